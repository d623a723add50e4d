"""Expected rows for the file and streaming jobs, computed by brute force."""

from collections import Counter, defaultdict
from datetime import timedelta

from tests import brute_force as plain

SPLITS = ("train", "val", "test")


def list_article_paths(files):
    paths = (file["path"] for file in files)
    return sorted(
        path for path in paths if path.endswith(".nxml") and _is_single_line(path)
    )


def id_lines(examples, split):
    return sorted(
        f"pmc{row[1]}"
        for row in examples
        if row[2] == split and _is_single_line(row[1])
    )


def build_vocabulary_lines(examples):
    return [
        f"{token} {token_id}"
        for token, _, token_id in plain.build_train_vocabulary(examples)
    ]


def inventory(files):
    examples = plain.examples(files)
    entries = {
        "filelist": list_article_paths(files),
        "vocab": build_vocabulary_lines(examples),
    }
    for split in SPLITS:
        entries[f"{split}_ids"] = id_lines(examples, split)
        entries[f"{split}_examples"] = [
            row[3] + row[4] for row in examples if row[2] == split
        ]
    return [
        (name, len(values), len("".join(values).encode()))
        for name, values in entries.items()
    ]


def build_released_examples(files, lines):
    splits_by_id = {
        pmc_id: set(splits) for pmc_id, splits in plain.get_splits_by_id(lines).items()
    }
    return [
        (path, pmc_id, *splits_by_id[pmc_id.strip()], *texts)
        for path, pmc_id, _, *texts in plain.examples(files)
        if len(splits_by_id.get(pmc_id.strip(), ())) == 1
    ]


def extract_manifest_articles(files, lines):
    """Return the complete article rows and `(line_no, reject_reason)` for each rejected line."""
    contents = {file["path"]: file["content"] for file in files}
    extracted = [
        (line["line_no"], line["path"], plain.extract(contents.get(line["path"])))
        for line in lines
    ]
    valid_rows = [
        (n, p, p.split("/")[-1], *a.fields)
        for n, p, a in extracted
        if not a.reject_reason
    ]
    return valid_rows, [
        (n, article.reject_reason)
        for n, _, article in extracted
        if article.reject_reason
    ]


def get_ordered_records(files):
    return [
        (r[0], r[1], position, *r[3:])
        for position, r in enumerate(plain.records(files))
    ]


def get_streamed_records(files):
    return [
        (*record[:2], record[0].split("/")[1], *record[3:])
        for record in plain.records(files)
    ]


def extract_deliveries(deliveries):
    active_rows = [row for row in _distinct(deliveries) if not row["withdrawn"]]
    extracted = [
        (row["delivery_id"], row["path"], plain.extract(row["content"]))
        for row in active_rows
    ]
    return [
        (delivery_id, path, *a.fields, a.reject_reason)
        for delivery_id, path, a in extracted
    ]


def get_active_articles(deliveries):
    n_versions = Counter(row["path"] for row in _distinct(deliveries))
    rows = []
    for path, row in plain.get_latest_versions(deliveries).items():
        pmc_id, *texts = plain.extract(
            row["content"] if _get_extraction_outcome(row) == "kept" else None
        ).fields
        status_fields = (
            row["delivery_id"],
            n_versions[path],
            _get_extraction_outcome(row),
        )
        rows.append((path, *status_fields, pmc_id, plain.assign_split(pmc_id), *texts))
    return rows


def compute_daily_yield(deliveries):
    groups = defaultdict(list)
    for row in _distinct(deliveries):
        event_time = row["modified_at"] or row["received_at"]
        is_late = row["received_at"] - event_time > timedelta(hours=24)
        groups[event_time.date(), _get_extraction_outcome(row)].append(
            (1, len(row["content"] or b""), is_late)
        )
    return [(*key, *map(sum, zip(*rows))) for key, rows in groups.items()]


def count_train_tokens(tokenized):
    train_rows = [
        row for row in tokenized if plain.assign_split(row["pmc_id"]) == "train"
    ]
    texts = [
        row[name]
        for row in train_rows
        for name in ("processed_abstract", "processed_full_text")
    ]
    return Counter(plain.tokens(*texts)).items()


def build_incremental_examples(marked_articles):
    """Return `(row_id, pmc_id, split, article, abstract)` for marked articles without nulls."""
    rows = [
        (r["row_id"], r["pmc_id"], r["full_text"], r["abstract"])
        for r in marked_articles
    ]
    complete_rows = (row for row in rows if None not in row)
    return [
        (*row[:2], plain.assign_split(row[1]), *map(plain.process, row[2:]))
        for row in complete_rows
    ]


def _is_single_line(text):
    return "\n" not in text and "\r" not in text


def _distinct(deliveries):
    return {
        row["delivery_id"]: row for row in deliveries if row["path"].endswith(".nxml")
    }.values()


def _get_extraction_outcome(delivery):
    if delivery["withdrawn"]:
        return "withdrawn"
    return plain.extract(delivery["content"]).reject_reason or "kept"
