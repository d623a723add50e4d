"""Brute-force reference implementation of the library's rules in plain Python.

It shares no code with the library: it uses a different XML API, recursion instead of flat outlines,
character scanning instead of regular expressions, and its own protobuf wire format decoder.
"""

import hashlib
import struct
from collections import Counter
from dataclasses import dataclass, field
from xml.parsers import expat

BOUNDARY_MARKERS = ("<s>", "</s>", "<sec>", "</sec>")
MARKERS = (*BOUNDARY_MARKERS, "<t>", "</t>")
ABBREVIATIONS = ("e.g", "i.e", "al", "vs", "fig", "dr")
CLOSERS = "\"')]}”’"


def ends_sentence(word, abbreviations=ABBREVIATIONS):
    stripped = word.rstrip(CLOSERS)
    if not stripped.endswith(".") or stripped.endswith("..."):
        return stripped.endswith(("!", "?"))
    stem = stripped[max(map(stripped.rfind, '([{">')) + 1 : -1]
    return not (stem.lower() in abbreviations or (len(stem) == 1 and stem.isalpha()))


def split_sentences(text):
    sentences = [[]]
    for word in text.split():
        sentences[-1].append(word)
        if ends_sentence(word):
            sentences.append([])
    return [" ".join(words) for words in sentences if words]


def _tokenize_word(word, is_sentence_end):
    stripped = word.rstrip(CLOSERS)
    period_index = (
        len(stripped) - 1 if is_sentence_end and not stripped.endswith("...") else None
    )
    spaced, i = "", 0
    while i < len(word):
        piece = next(
            (symbol for symbol in ("...", "--") if word.startswith(symbol, i)), word[i]
        )
        if piece == '"':
            spaced += " `` " if i == 0 or word[i - 1] in "([{<" else " '' "
        elif len(piece) > 1 or piece in "?!;@#$%&()[]{}<>" or i == period_index:
            spaced += f" {piece} "
        elif piece in ",:" and word[i + 1 : i + 2] not in list("0123456789"):
            spaced += f" {piece} "
        else:
            spaced += piece
        i += len(piece)
    return spaced.split()


def _split_suffix(token):
    for suffix in ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'"):
        stem = token.removesuffix(suffix)
        if stem != token and stem and not stem.endswith("'"):
            return [stem, suffix]
    return [token]


def tokenize(text, abbreviations=ABBREVIATIONS, ends=None):
    """Tokenize `text`. If given, `ends` overrides the detected indexes of sentence-ending words."""
    if text is None:
        return None
    words = text.split()
    if ends is None:
        ends = {i for i, word in enumerate(words) if ends_sentence(word, abbreviations)}
    pieces = [
        piece.lower()
        for i, word in enumerate(words)
        for piece in _tokenize_word(word, i in ends)
    ]
    split_tokens = [token for piece in pieces for token in _split_suffix(piece)]
    return " ".join("can not" if token == "cannot" else token for token in split_tokens)


def process(text, abbreviations=ABBREVIATIONS, ends=None):
    if text is None:
        return None
    merged = []
    for token in tokenize(text, abbreviations, ends).split():
        merged.append(token)
        if merged[-3:-2] == ["<"] and token == ">" and "".join(merged[-3:]) in MARKERS:
            merged[-3:] = ["".join(merged[-3:])]
    return " ".join(merged)


def tokens(*texts):
    return [token.lower() for text in texts for token in (text or "").split()]


def assign_split(article_id, seed=45):
    if article_id is None:
        return None
    bucket = (
        int(hashlib.md5(f"{seed}:{article_id}".encode()).hexdigest()[:8], 16) % 10_000
    )
    return "train" if bucket < 9000 else "val" if bucket < 9500 else "test"


def build_vocabulary(texts, size=200_000):
    """Return the vocabulary as `(token, term_count, token_id)` rows."""
    ranked = sorted(
        Counter(tokens(*texts)).items(), key=lambda item: (-item[1], item[0])
    )[:size]
    entries = [item for item in ranked if item[0] not in BOUNDARY_MARKERS]
    return [(token, count, token_id) for token_id, (token, count) in enumerate(entries)]


@dataclass(eq=False)
class Node:
    """An XML element, or a comment or processing instruction if `name` is None.

    `content` holds child nodes and text strings.
    """

    name: str | None
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    @property
    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    @property
    def texts(self):
        return [item for item in self.content if isinstance(item, str)]

    def below(self):
        for child in self.children:
            yield child
            yield from child.below()

    def first(self, name):
        return next((node for node in self.below() if node.name == name), None)


def parse(content):
    """Parse XML and return the root element, or None if parsing fails."""
    stack = [Node(None)]

    def handle_start(name, attributes):
        stack.append(Node(name.split(" ")[-1], attributes))
        stack[-2].content.append(stack[-1])

    def handle_text(data):
        siblings = stack[-1].content
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        elif data:
            siblings.append(data)

    def handle_non_element(*_):
        stack[-1].content.append(Node(None))

    def reject_entity(*_):
        raise ValueError("entity not defined in the file")

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start,
        lambda _: stack.pop(),
    )
    parser.CharacterDataHandler = handle_text
    parser.CommentHandler = parser.ProcessingInstructionHandler = handle_non_element
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = reject_entity
    try:
        parser.Parse(content or b"", True)
    except (expat.ExpatError, ValueError, LookupError):
        return None
    return next(node for node in stack[0].children if node.name)


def article_ids(root):
    nodes = [node for node in root.below() if node.name == "article-id"] if root else []
    return [
        (node.attributes.get("pub-id-type"), (node.texts or [None])[0])
        for node in nodes
    ]


def archive_id(root):
    pmc_id = None
    for id_type, value in article_ids(root):
        if id_type is None or (id_type == "pmc" and value is None):
            return None
        if id_type == "pmc":
            pmc_id = value
    return pmc_id


def sections(root, part):
    part_node = root.first(part) if root else None
    return part_node.children if part_node else []


def prose_nodes(node):
    for child in node.children:
        yield from [child] if child.name in ("title", "p") else prose_nodes(child)


def fragments(section):
    return [(node.name, text) for node in prose_nodes(section) for text in node.texts]


def clean(text):
    chars = list(text)
    while chars and chars[-1].isspace():
        chars.pop()
    if len(chars) < 2:
        return None
    for index, bracket in ((-1, "("), (0, ")"), (-1, "["), (0, "]")):
        while chars and chars[index] == bracket:
            chars.pop(index)
    return "".join(chars)


def _render_node(node):
    template = {"title": " <t>{}</t>", "p": " {}"}.get(node.name)
    if template is None:
        return f" {render(node)}"
    return "".join(
        template.format(text) for text in map(clean, node.texts) if text is not None
    )


def render(node):
    return " ".join(piece for piece in map(_render_node, node.children) if piece)


def is_long_enough(part, rendered):
    return len(rendered) >= 5 if part == "abstract" else len(rendered.split()) >= 6


def normalize(part, text):
    spaced = [w if part == "body" and w[0] in ".," else f" {w}" for w in text.split()]
    return "".join(spaced).removeprefix(" ")


def get_valid_section_texts(root, part):
    rendered = map(render, sections(root, part))
    return [normalize(part, text) for text in rendered if is_long_enough(part, text)]


def get_abstract_sentences(root):
    if len(sections(root, "abstract")) < 2:
        return []
    return [split_sentences(text) for text in get_valid_section_texts(root, "abstract")]


@dataclass
class Article:
    parsed: bool
    pmc_id: str | None
    abstract: str | None
    full_text: str | None
    reject_reason: str | None

    @property
    def fields(self):
        return self.pmc_id, self.abstract, self.full_text


def extract(content):
    root = parse(content)
    if root is None:
        return Article(False, None, None, None, "parse_error")
    marked = [
        " ".join(f"<s>{s} </s>" for s in section)
        for section in get_abstract_sentences(root)
    ]
    abstract = " ".join(f"<sec>{section}</sec>" for section in marked)
    body = normalize(
        "body",
        " ".join(
            f"<sec> {text} </sec>" for text in get_valid_section_texts(root, "body")
        ),
    )
    reject_conditions = {
        "no_id": archive_id(root) is None,
        "no_abstract": root.first("abstract") is None,
        "unstructured_abstract": len(sections(root, "abstract")) < 2,
        "empty_abstract": not abstract,
        "no_body": root.first("body") is None,
        "empty_body": not body,
    }
    reason = next(
        (name for name, applies in reject_conditions.items() if applies), None
    )
    return Article(True, archive_id(root), abstract or None, body or None, reason)


def extract_complete_articles(files):
    """Return `{path: Article}` for valid article files, given rows with `path` and `content`."""
    articles = {
        f["path"]: extract(f["content"]) for f in files if f["path"].endswith(".nxml")
    }
    return {
        path: article for path, article in articles.items() if not article.reject_reason
    }


def examples(files):
    """Return tokenized examples as `(path, pmc_id, split, article, abstract)` rows."""
    return [
        (
            path,
            a.pmc_id,
            assign_split(a.pmc_id),
            process(a.full_text),
            process(a.abstract),
        )
        for path, a in extract_complete_articles(files).items()
    ]


def build_train_vocabulary(example_rows, size=200_000):
    return build_vocabulary(
        [text for row in example_rows if row[2] == "train" for text in row[3:]], size
    )


def get_splits_by_id(id_lines):
    """Map each id to a list of splits, with one entry per line that lists the id."""
    splits_by_id = {}
    for row in id_lines:
        line = row["id_line"] or ""
        if (
            row["split"] in ("train", "val", "test")
            and line[:3] == "pmc"
            and line[3:].strip()
        ):
            splits_by_id.setdefault(line[3:].strip(), []).append(row["split"])
    return splits_by_id


def get_latest_versions(*feeds):
    """Return `{path: row}` with the latest row for each article path."""

    def recency_key(row):
        values = row["modified_at"], row.get("delivery_id")
        return [(value is not None, value) for value in values]

    rows = [row for feed in feeds for row in feed if row["path"].endswith(".nxml")]
    return {row["path"]: row for row in sorted(rows, key=recency_key)}


def _read_varint(data, offset):
    value = 0
    for shift in range(0, 70, 7):
        value |= (data[offset] & 127) << shift
        offset += 1
        if data[offset - 1] < 128:
            return value % 2**64, offset
    raise ValueError("varint too long")


def _parse_fields(data):
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        if field_number == 0 or offset > len(data):
            raise ValueError("bad field")
        yield field_number, wire_type, value


def _get_nested_messages(data, field_number):
    return [
        value
        for number, wire_type, value in _parse_fields(data)
        if (number, wire_type) == (field_number, 2)
    ]


def _decode_feature_values(kind, data):
    for field_number, wire_type, value in _parse_fields(data):
        if field_number != 1:
            continue
        if (kind, wire_type) == ("bytes", 2):
            yield value
        elif kind == "float" and wire_type in (2, 5):
            yield from (number for (number,) in struct.iter_unpack("<f", value))
        elif (kind, wire_type) == ("int64", 0):
            yield (value + 2**63) % 2**64 - 2**63
        elif (kind, wire_type) == ("int64", 2):
            offset = 0
            while offset < len(value):
                integer, offset = _read_varint(value, offset)
                yield (integer + 2**63) % 2**64 - 2**63


def decode(payload):
    """Decode a serialized example into `{name: (kind, values)}`."""
    features = {}
    for entry in (
        entry
        for message in _get_nested_messages(payload, 1)
        for entry in _get_nested_messages(message, 1)
    ):
        feature = (None, [])
        for field_number, wire_type, value in _parse_fields(
            b"".join(_get_nested_messages(entry, 2))
        ):
            if wire_type == 2 and field_number <= 3:
                kind = ("bytes", "float", "int64")[field_number - 1]
                feature = (kind, list(_decode_feature_values(kind, value)))
        features[[b"", *_get_nested_messages(entry, 1)][-1].decode()] = feature
    return features


def get_text_feature(features, name):
    kind, values = features.get(name, (None, []))
    try:
        return values[0].decode() if kind == "bytes" and values else None
    except UnicodeDecodeError:
        return None


def read_shard(content):
    """Parse a shard and return `(payloads, status, damage_offset)`."""
    content, payloads, offset = content or b"", [], 0
    while offset < len(content):
        if len(content) - offset < 8:
            return payloads, "cut_header", offset
        (size,) = struct.unpack_from("<q", content, offset)
        if size < 0 or offset + 8 + size > len(content):
            return payloads, "bad_length" if size < 0 else "cut_payload", offset
        try:
            decode(content[offset + 8 : offset + 8 + size])
        except (ValueError, LookupError, struct.error):
            return payloads, "bad_payload", offset
        payloads.append(content[offset + 8 : offset + 8 + size])
        offset += 8 + size
    return payloads, "ok" if content else "empty", None


def is_shard_path(path):
    return (
        path.startswith("chunked/") and path.count("/") == 2 and path.endswith(".bin")
    )


def records(files):
    """Return `(path, record_idx, payload, article, abstract)` rows ordered by path and index."""
    rows = []
    for file in sorted(files, key=lambda row: row["path"]):
        payloads = read_shard(file["content"])[0] if is_shard_path(file["path"]) else []
        for index, payload in enumerate(payloads):
            texts = [
                get_text_feature(decode(payload), name)
                for name in ("article", "abstract")
            ]
            rows.append((file["path"], index, payload, *texts))
    return rows


def find_connected_components(nodes, edges):
    """Map each node to a frozenset of its connected component, using breadth-first search."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for node in nodes:
        if node not in components:
            visited, frontier = set(), {node}
            while frontier:
                visited |= frontier
                frontier = set().union(*map(neighbours.get, frontier)) - visited
            components.update(dict.fromkeys(visited, frozenset(visited)))
    return components
