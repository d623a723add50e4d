"""End-to-end and per-step extraction tests using hand-computed cases and a brute-force reference."""

import random

import pytest

from gistmill.operators import articles, sections
from gistmill.queries import extraction
from gistmill.settings import Settings
from tests import brute_force as plain
from tests.samples import article, as_bytes, make_body_xml, make_article_id_xml
from tests.support import assert_rows

SECTION_KEY_SCHEMA = "path string, part string, section_idx int"
ARTICLE_FIELDS_SCHEMA = "pmc_id string, abstract string, full_text string"


def parse_xml_roots(tables):
    return [
        (file["path"], plain.parse(file["content"])) for file in tables.article_files()
    ]


def get_all_sections(tables):
    return [
        ((path, part, index), section)
        for path, root in parse_xml_roots(tables)
        for part in ("abstract", "body")
        for index, section in enumerate(plain.sections(root, part))
    ]


def render_all_sections(tables):
    return [(key, plain.render(section)) for key, section in get_all_sections(tables)]


def extract(spark, contents, settings=Settings()):
    files_df = spark.createDataFrame(
        enumerate(map(as_bytes, contents)), "n int, content binary"
    )
    return articles.extract_articles(files_df, settings).orderBy("n")


def test_extracts_and_processes_sample_article(spark):
    row = articles.process_articles(extract(spark, [article()])).first()
    assert row.pmc_id == "1001"
    assert row.abstract == (
        "<sec><s><t>Aim</t> We study sleep. </s> <s>It matters. </s></sec> "
        "<sec><s><t>Result</t> Sleep helps memory. </s></sec>"
    )
    assert row.full_text == (
        "<sec> <t>Intro</t> Sleep helps memory in adults. We test young mice. </sec>"
    )
    assert row.processed_abstract == (
        "<sec> <s> <t> aim </t> we study sleep . </s> <s> it matters . </s> </sec> "
        "<sec> <s> <t> result </t> sleep helps memory . </s> </sec>"
    )
    assert row.processed_full_text == (
        "<sec> <t> intro </t> sleep helps memory in adults . we test young mice . </sec>"
    )


def test_renders_sample_sections(spark):
    cases = {
        "<title>Top</title><sec><title>Sub</title><p>Deep.</p></sec>": (
            "<t>Top</t> <t>Sub</t> Deep."
        ),
        "<fig><label>Fig 1</label><caption><p>A cell.</p></caption></fig>": "A cell.",
        "<p>CO<sub>2</sub> rose.</p>": "CO rose.",
        "<p>Shown<xref>1</xref>.</p>": "Shown",
        "<p>See [<xref>1</xref>, <xref>2</xref>] here.</p>": "See here.",
        "<p>See [(<xref>1</xref>)].</p>": "See .",
        "<p>See ([<xref>1</xref>]).</p>": "See ( ).",
        "<title>Role of <italic>X</italic> in mice</title>": "<t>Role of</t> <t> in mice</t>",
        "<p>ab<!-- note -->cd</p>": "ab cd",
    }
    xml = article(abstract="".join(f"<sec>{case}</sec>" for case in cases), body=None)
    exploded_df = sections.explode_sections(
        spark.createDataFrame([(xml,)], "content string")
    )
    normalized_df = sections.normalize_spacing(sections.render_sections(exploded_df))
    assert_rows(
        normalized_df.select("section_idx", "section_text"), enumerate(cases.values())
    )


def test_invalid_field_is_null_without_affecting_other_fields(spark):
    contents = [
        article(abstract=None),
        article(body=make_body_xml("a b c d e")),
        article(ids="<article-id>5</article-id>"),
        article(
            ids=make_article_id_xml("2002"),
            abstract="<p>aa<i/>bb<i/>cc<i/></p><p>dd</p>",
        ),
    ]
    no_abstract, short_body, untyped_id, valid = extract(spark, contents).collect()
    assert no_abstract.abstract is None and no_abstract.pmc_id and no_abstract.full_text
    assert short_body.full_text is None and short_body.pmc_id and short_body.abstract
    assert untyped_id.pmc_id is None and untyped_id.abstract and untyped_id.full_text
    assert (valid.pmc_id, valid.abstract, valid.reject_reason) == (
        "2002",
        "<sec></sec>",
        None,
    )


def test_xml_in_string_column_ignores_declared_encoding(spark):
    prolog = '<?xml version="1.0" encoding="ISO-8859-1"?>'
    xml = article(body=make_body_xml("β b c d e é"), prolog=prolog)
    extracted_df = articles.extract_articles(
        spark.createDataFrame([(xml,)], "doc string"), xml="doc"
    )
    assert extracted_df.first().full_text == "<sec> β b c d e é </sec>"


def test_entities_in_attributes_must_be_defined(spark):
    prolog = '<!DOCTYPE article SYSTEM "a&b;.dtd" [<!ENTITY lab "Unit 9">]><!-- &c; -->'
    body = make_body_xml("<![CDATA[&d;]]>")
    values = ["&lab;&amp;e;&#65;", "&nbsp;"]
    contents = [
        article(root=f' note="{value}"', prolog=prolog, body=body) for value in values
    ]
    contents += [content.encode("utf-16") for content in contents]
    assert [row.parsed for row in extract(spark, contents).collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_thresholds_are_configurable(spark):
    xml = article(abstract=make_body_xml("ab"), body=make_body_xml("one two"))
    lenient_settings = Settings(
        min_abstract_children=1, min_abstract_chars=3, min_body_words=2
    )
    assert extract(spark, [xml]).first().reject_reason == "unstructured_abstract"
    assert extract(spark, [xml], lenient_settings).first().reject_reason is None


def test_handles_deep_nesting_and_long_text(spark):
    nested_xml = "<sec>" * 20_000 + "<p>a b c d e f</p>" + "</sec>" * 20_000
    long_text = "é word, " * 200_000 + " " * 200_000 + "end"
    nested_row, long_row = extract(
        spark, [article(body=nested_xml), article(body=make_body_xml(long_text))]
    ).collect()
    assert nested_row.full_text == "<sec> a b c d e f </sec>"
    assert long_row.full_text == f"<sec> {' '.join(long_text.split())} </sec>"


def test_corrupted_files_do_not_fail_the_job(spark):
    # Fuzz a valid article by overwriting a few bytes at random.
    rng = random.Random(1)
    contents = []
    for _ in range(1500):
        content = bytearray(article().encode())
        for _ in range(rng.randint(1, 2)):
            content[rng.randrange(len(content))] = rng.choice(b"<>&/ .([])a\x00\xff")
        contents.append(bytes(content))
    extracted_df = extract(spark, contents)
    result = extracted_df.select(
        "n", "pmc_id", "abstract", "full_text", "reject_reason"
    )
    expected = map(plain.extract, contents)
    assert_rows(
        result, [(n, *a.fields, a.reject_reason) for n, a in enumerate(expected)]
    )


def test_rendering_matches_recursive_reference_on_random_xml(spark):
    rng = random.Random(2)

    def generate_xml(depth):
        fragments = []
        for _ in range(rng.randint(0, 4)):
            tag = rng.choice(["p", "p", "title", "sec", "i"])
            texts = ["a", "ab ", " ", ")x(", "([", " .", "<!--c-->", "<?p?>"]
            if depth < 4 and rng.random() < 0.6:
                fragments.append(f"<{tag}>{generate_xml(depth + 1)}</{tag}>")
            else:
                fragments.append(rng.choice(texts))
        return "".join(fragments)

    xml = article(body="".join(f"<sec>{generate_xml(0)}</sec>" for _ in range(3000)))
    files_df = spark.createDataFrame([(xml,)], "content string")
    exploded_df = sections.explode_sections(files_df, ["body"])
    expected = map(plain.render, plain.sections(plain.parse(xml), "body"))
    assert_rows(sections.render_sections(exploded_df).drop("part"), enumerate(expected))


def test_with_file_name(spark, tables):
    expected = [
        (file["path"], file["path"].split("/")[-1]) for file in tables.article_files()
    ]
    result = tables.run(spark, extraction.with_file_name)
    assert_rows(result, expected, "path string, file_name string")


def test_extract_articles(spark, tables):
    extracted = [
        (file["path"], plain.extract(file["content"]))
        for file in tables.article_files()
    ]
    assert_rows(
        tables.run(spark, extraction.extract_articles),
        [(path, path.split("/")[-1], a.parsed, *a.fields) for path, a in extracted],
        f"path string, file_name string, parsed boolean, {ARTICLE_FIELDS_SCHEMA}",
    )


def test_keep_complete_articles(spark, tables):
    complete_articles = plain.extract_complete_articles(tables.article_files())
    assert_rows(
        tables.run(spark, extraction.keep_complete_articles),
        [
            (path, path.split("/")[-1], *a.fields)
            for path, a in complete_articles.items()
        ],
        f"path string, file_name string, {ARTICLE_FIELDS_SCHEMA}",
    )


def test_explain_rejections(spark, tables):
    reasons = [
        (file["path"], file["journal"], plain.extract(file["content"]).reject_reason)
        for file in tables.article_files()
    ]
    result = tables.run(spark, extraction.explain_rejections)
    assert result.columns == ["path", "journal", "reject_reason", "detail"]
    assert_rows(result.drop("detail"), [row for row in reasons if row[2]])


def test_select_article_id(spark, tables):
    assert_rows(
        tables.run(spark, extraction.select_article_id),
        [
            (p, plain.archive_id(root), len(plain.article_ids(root)))
            for p, root in parse_xml_roots(tables)
        ],
        "path string, pmc_id string, n_ids int",
    )


def test_keep_structured_abstracts(spark, tables):
    child_counts = [
        (path, len(plain.sections(root, "abstract")))
        for path, root in parse_xml_roots(tables)
    ]
    result = tables.run(spark, extraction.keep_structured_abstracts)
    assert_rows(
        result,
        [row for row in child_counts if row[1] >= 2],
        "path string, n_children int",
    )


def test_assemble_abstract(spark, tables):
    expected = []
    for file in tables.article_files():
        valid_sections = plain.get_abstract_sentences(plain.parse(file["content"]))
        abstract = plain.extract(file["content"]).abstract
        expected.append(
            (file["path"], abstract, len(valid_sections), sum(map(len, valid_sections)))
        )
    result = tables.run(spark, extraction.assemble_abstract)
    assert_rows(
        result,
        expected,
        "path string, abstract string, n_sections int, n_sentences int",
    )


def test_assemble_body(spark, tables):
    expected = []
    for file in tables.article_files():
        valid_sections = plain.get_valid_section_texts(
            plain.parse(file["content"]), "body"
        )
        expected.append(
            (
                file["path"],
                plain.extract(file["content"]).full_text,
                len(valid_sections),
            )
        )
    result = tables.run(spark, extraction.assemble_body)
    assert_rows(result, expected, "path string, full_text string, n_sections int")


def test_explode_sections(spark, tables):
    expected = []
    for key, section in get_all_sections(tables):
        texts = [text for _, text in plain.fragments(section)]
        expected.append((*key, section.name, len(texts), "".join(texts)))
    result = tables.run(spark, extraction.explode_sections)
    assert_rows(
        result,
        expected,
        f"{SECTION_KEY_SCHEMA}, tag string, n_fragments int, raw_text string",
    )


def test_strip_citation_residue(spark, tables):
    expected = [
        (*key, index, kind, plain.clean(text))
        for key, section in get_all_sections(tables)
        for index, (kind, text) in enumerate(plain.fragments(section))
        if plain.clean(text) is not None
    ]
    result = tables.run(spark, extraction.strip_citation_residue)
    schema = f"{SECTION_KEY_SCHEMA}, fragment_idx int, kind string, clean_text string"
    assert_rows(result, expected, schema)


def test_render_sections(spark, tables):
    expected = [(*key, text) for key, text in render_all_sections(tables)]
    result = tables.run(spark, extraction.render_sections)
    assert_rows(result, expected, f"{SECTION_KEY_SCHEMA}, rendered string")


def test_drop_short_sections(spark, tables):
    expected = [
        (*key, len(text), len(text.split()))
        for key, text in render_all_sections(tables)
        if plain.is_long_enough(key[1], text)
    ]
    result = tables.run(spark, extraction.drop_short_sections)
    assert_rows(result, expected, f"{SECTION_KEY_SCHEMA}, n_chars int, n_words int")


def test_normalize_spacing(spark, tables):
    expected = [
        (*key, plain.normalize(key[1], text))
        for key, text in render_all_sections(tables)
    ]
    result = tables.run(spark, extraction.normalize_spacing)
    assert_rows(result, expected, f"{SECTION_KEY_SCHEMA}, section_text string")


def test_split_sentences(spark, tables):
    expected = [
        (path, index, *indexed_sentence)
        for (path, part, index), text in render_all_sections(tables)
        if part == "abstract" and plain.is_long_enough(part, text)
        for indexed_sentence in enumerate(plain.split_sentences(text))
    ]
    result = tables.run(spark, extraction.split_sentences)
    assert_rows(
        result,
        expected,
        "path string, section_idx int, sentence_idx int, sentence string",
    )


@pytest.mark.parametrize("name", ["min_body_words", "vocabulary_size", "n_shards"])
def test_sizes_must_be_positive(name):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: 0})
