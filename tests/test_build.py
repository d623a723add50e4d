"""End-to-end build tests: outputs, crash recovery, reruns and rebuilds from released ID lists."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gistmill.plans import build
from gistmill.plans.build import DatasetBuild, build_dataset
from gistmill.plans.export import export_id_lists
from gistmill.plans.released import select_listed_articles, rebuild_released_split
from gistmill.queries.extraction import article_files
from gistmill.settings import Settings
from gistmill.sinks import shards as shard_sink
from gistmill.sources.example_format import ExampleCodec
from gistmill.sources.listings import read_id_lists
from gistmill.storage.location import Location
from tests import brute_force as plain
from tests import expected
from tests.samples import (
    EDGE_CASE_TABLES,
    TRAIN_ID,
    VAL_ID,
    article,
    make_body_xml,
    make_file_rows,
)
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedCrash,
    CrossProcessCounter,
    assert_rows,
    configured,
    killed_on_reaching,
    read_lines,
    as_remote_storage,
    read_visible_files,
    write_tree,
)


def assert_training_files(dataset_dir, examples):
    """Decode a dataset's files without the library and compare them with the expected examples."""
    assert read_lines(dataset_dir / "vocab") == expected.build_vocabulary_lines(
        examples
    )
    records = plain.records(read_visible_files(dataset_dir))
    for split in expected.SPLITS:
        assert sorted(read_lines(dataset_dir / f"{split}_ids")) == expected.id_lines(
            examples, split
        )
        written_texts = [
            record[3:] for record in records if record[0].split("/")[1] == split
        ]
        assert sorted(written_texts) == sorted(
            row[3:] for row in examples if row[2] == split
        )


def get_file_fingerprints(directory, pattern):
    """Return (inode, mtime) for each matching file, to detect rewrites regardless of renames."""
    return {
        (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in directory.glob(pattern)
    }


def test_build_dataset(spark, tables, tmp_path):
    files = tables.rows("article_files")
    output_dir = tmp_path / "out [1] %20"
    dataset = build_dataset(spark, write_tree(tmp_path / "in", files), output_dir)
    examples = plain.examples(files)
    schema = "path string, pmc_id string, split string, article string, abstract string"
    assert_rows(dataset.examples().drop("shard"), examples, schema)
    assert_training_files(output_dir, examples)

    shard_records = {
        (record[0], *record[3:])
        for record in plain.records(read_visible_files(output_dir))
    }
    for row in dataset.examples().collect():
        assert (
            f"chunked/{row.split}/{row.split}-{row.shard}.bin",
            *row[4:],
        ) in shard_records
    reject_reasons = {
        f["path"]: plain.extract(f["content"]).reject_reason
        for f in tables.article_files()
    }
    assert_rows(
        dataset.quarantine().drop("detail"),
        [row for row in reject_reasons.items() if row[1]],
    )
    assert sorted(read_lines(output_dir / "filelist")) == expected.list_article_paths(
        files
    )
    schema = "artifact string, n_entries bigint, n_bytes bigint"
    assert_rows(dataset.inventory(), expected.inventory(files), schema)


def test_interrupted_build_resumes_from_checkpoint(spark, tmp_path, monkeypatch):
    contents_by_path = {
        f"{n}.nxml": article(n, body=make_body_xml(f"a b c d e {n}"))
        for n in range(400)
    }
    input_dir = write_tree(tmp_path / "in", make_file_rows(contents_by_path))
    output_dir = tmp_path / "out"

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatasetBuild, "write_outputs", crash)
        build_dataset(spark, input_dir, output_dir)
    example_fingerprints = get_file_fingerprints(
        output_dir, "_build-*/examples/*/*.parquet"
    )

    [staging_dir] = output_dir.glob("_build-*")
    last_text = (
        spark.read.parquet(str(staging_dir / "examples"))
        .orderBy("shard")
        .tail(1)[0]
        .article
    )

    class FailingCodec(ExampleCodec):
        def encode(self, article, abstract):
            if article == last_text.encode():
                raise OSError("failure made up for the test")
            return super().encode(article, abstract)

    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="made up"
    ):
        patch.setattr(shard_sink, "ExampleCodec", FailingCodec)
        build_dataset(spark, input_dir, output_dir)
    staged_shard_fingerprints = get_file_fingerprints(staging_dir, "chunked/*/*.bin")
    assert example_fingerprints and staged_shard_fingerprints
    assert {
        plain.read_shard(f["content"])[1]
        for f in read_visible_files(staging_dir / "chunked")
    } == {"ok"}
    assert read_visible_files(output_dir) == []

    with killed_on_reaching(output_dir / "vocab"):
        build_dataset(spark, input_dir, output_dir)
    assert not (output_dir / "_SUCCESS").exists()

    build_dataset(spark, input_dir, output_dir)
    assert_training_files(output_dir, plain.examples(make_file_rows(contents_by_path)))
    assert (
        get_file_fingerprints(output_dir, "examples/*/*.parquet")
        == example_fingerprints
    )
    assert (
        get_file_fingerprints(output_dir, "chunked/*/*.bin") > staged_shard_fingerprints
    )

    final_fingerprints = get_file_fingerprints(output_dir, "**/*")
    monkeypatch.setattr(build, "extract_articles", crash)
    build_dataset(spark, input_dir, output_dir)
    assert get_file_fingerprints(output_dir, "**/*") == final_fingerprints


def test_interrupted_extraction_reruns_only_incomplete_batch(
    spark, tmp_path, monkeypatch
):
    files = make_file_rows(
        {f"{n}.nxml": article(n) for n in range(30)} | {"bad.nxml": "<"}
    )
    input_dir = write_tree(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    started_batches = []
    monkeypatch.setattr(build, "BATCH_BYTES", 1)
    monkeypatch.setattr(build, "MAX_BATCHES", 3)

    class CrashOnceBuild(DatasetBuild):
        def extract_batch(self, batch, tables):
            started_batches.append(tables["examples"].name)
            if len(started_batches) == 3:
                raise SimulatedCrash
            super().extract_batch(batch, tables)

    with pytest.raises(SimulatedCrash):
        CrashOnceBuild(spark, input_dir, output_dir).run()
    dataset = CrashOnceBuild(spark, input_dir, output_dir).run()
    assert started_batches == ["batch=0", "batch=1", "batch=2", "batch=2"]
    assert_training_files(output_dir, plain.examples(files))
    assert_rows(dataset.quarantine().drop("detail"), [("bad.nxml", "parse_error")])


def test_build_fails_on_outage_and_retries_transient_timeouts(
    spark, tmp_path, monkeypatch
):
    files = make_file_rows({f"{n}.nxml": article(n) for n in range(10)})
    input_dir = as_remote_storage(write_tree(tmp_path / "in", files))
    output_dir = tmp_path / "out"
    original_open = Location.open
    timeouts = CrossProcessCounter(tmp_path / "timeouts")
    outage_marker = tmp_path / "outage"

    def flaky_open(file):
        if file.name == "7.nxml" and outage_marker.exists():
            raise ConnectionResetError("outage made up for the test")
        if (
            file.name.endswith(".nxml")
            and not outage_marker.exists()
            and not timeouts.counts()[file.name]
        ):
            timeouts.add(file.name)
            raise TimeoutError("timeout made up for the test")
        return original_open(file)

    monkeypatch.setattr(Location, "open", flaky_open)
    outage_marker.touch()
    with pytest.raises(PythonException, match="outage made up"):
        build_dataset(spark, input_dir, output_dir)
    assert not (output_dir / "_SUCCESS").exists()
    outage_marker.unlink()
    build_dataset(spark, input_dir, output_dir)
    assert timeouts.counts().total() == 10
    assert_training_files(output_dir, plain.examples(files))


def test_changed_input_or_settings_trigger_full_rebuild(spark, tmp_path):
    initial_files = make_file_rows(
        {f"{n}.nxml": article(n) for n in (1, 2, 3, 4, VAL_ID)}
    )
    input_dir = write_tree(tmp_path / "in", initial_files)
    output_dir = tmp_path / "out"
    build_dataset(spark, input_dir, output_dir)
    (output_dir / "notes.txt").write_text("kept by hand")

    build_dataset(spark, input_dir, output_dir, Settings(n_shards=1))
    assert {file.name for file in output_dir.glob("chunked/*/*")} == {
        "train-0.bin",
        "val-0.bin",
    }

    revised_files = make_file_rows(
        {f"{VAL_ID}.nxml": article(5, body=make_body_xml("u v w x y z"))}
    )
    build_dataset(
        spark, write_tree(input_dir, revised_files), output_dir, Settings(n_shards=1)
    )
    assert_training_files(
        output_dir, plain.examples(initial_files[:-1] + revised_files)
    )
    assert (output_dir / "notes.txt").read_text() == "kept by hand"
    assert len(list(output_dir.glob("_superseded/*/chunked"))) == 2


def test_shard_bytes_do_not_depend_on_parallelism(spark, tmp_path):
    input_dir = write_tree(tmp_path / "in", EDGE_CASE_TABLES["article_files"])
    for n_partitions in ("1", "5"):
        conf = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with configured(spark, conf):
            build_dataset(
                spark, input_dir, tmp_path / n_partitions, Settings(n_shards=3)
            )
    assert read_visible_files(tmp_path / "1/chunked") == read_visible_files(
        tmp_path / "5/chunked"
    )


def test_rebuild_released_split(spark, tables, tmp_path):
    id_rows = tables.rows("released_ids")
    for split in expected.SPLITS:
        text = "".join(
            f"{row['id_line'] or ''}\n" for row in id_rows if row["split"] == split
        )
        (tmp_path / f"{split}_ids.txt").write_bytes(text.encode())
    splits_by_id = {
        pmc_id: sorted(set(splits))
        for pmc_id, splits in plain.get_splits_by_id(id_rows).items()
    }
    examples = expected.build_released_examples(tables.article_files(), id_rows)
    files_df = tables.run(spark, article_files)
    output_dir = tmp_path / "out"
    dataset = rebuild_released_split(
        files_df, read_id_lists(spark, tmp_path), output_dir
    )
    assert_rows(dataset.examples().drop("shard"), examples)
    assert_training_files(output_dir, examples)
    used_ids = {row[1].strip() for row in examples}
    expected_unused_rows = [
        (
            pmc_id,
            ",".join(splits),
            "conflict" if len(splits) > 1 else "no_usable_article",
        )
        for pmc_id, splits in splits_by_id.items()
        if pmc_id not in used_ids
    ]
    assert_rows(
        spark.read.parquet(str(output_dir / "unused_ids")), expected_unused_rows
    )


def test_large_id_lists_avoid_materialization_and_skip_unlisted_text(spark):
    pmc_id = F.col("id").cast("string")
    text = F.when(F.col("id") % 10 == 0, "text").otherwise(
        F.raise_error(F.lit("not listed"))
    )
    articles_df = spark.range(2000).select(
        pmc_id.alias("path"), pmc_id.alias("pmc_id"), text
    )
    membership_df = spark.range(0, 3000, 10).select(
        pmc_id.alias("listed_id"), F.lit("val")
    )
    with configured(spark, NO_BROADCAST_CONF):
        listed_df = select_listed_articles(articles_df, membership_df)
        assert_rows(
            listed_df, [(str(n), str(n), "text", "val") for n in range(0, 2000, 10)]
        )
    assert listed_df.inputFiles() == []


def test_rerun_removes_stale_id_lines(spark, tmp_path):
    export_id_lists(
        spark.createDataFrame([(TRAIN_ID,), (VAL_ID,)], "pmc_id string"), tmp_path
    )
    dataset = export_id_lists(
        spark.createDataFrame([("1",)] * 2, "pmc_id string"), tmp_path
    )
    assert_rows(dataset.id_lines(), [("train", "pmc1")] * 2)
