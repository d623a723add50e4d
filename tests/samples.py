"""Small edge-case inputs for the tests. All data, including the corrupted files, is synthetic."""

import struct
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

ABSTRACT = (
    "<sec><title>Aim</title><p>We study sleep. It matters.</p></sec>"
    "<sec><title>Result</title><p>Sleep helps memory.</p></sec>"
)
BODY = (
    "<sec><title>Intro</title><p>Sleep helps memory in adults [<xref>1</xref>]. "
    "We test <italic>very</italic> young mice.</p></sec>"
    "<sec><title>Note</title><p>Too short.</p></sec>"
)

# IDs that hash to each split with the default seed.
TRAIN_ID, VAL_ID, TEST_ID = "1001", "2029", "3018"

NOON = datetime(2024, 6, 1, 12)


def make_article_id_xml(value, id_type="pmc"):
    return f'<article-id pub-id-type="{id_type}">{value}</article-id>'


def article(
    pmc_id=TRAIN_ID, *, ids="", abstract=ABSTRACT, body=BODY, root="", prolog=""
):
    """Build an article's XML, omitting the PMC ID, abstract or body if it is None."""
    front_xml = ("" if pmc_id is None else make_article_id_xml(pmc_id)) + ids
    front_xml += "" if abstract is None else f"<abstract>{abstract}</abstract>"
    body_xml = "" if body is None else f"<body>{body}</body>"
    return f"{prolog}<article{root}><front>{front_xml}</front>{body_xml}</article>"


def make_body_xml(text):
    return f"<sec><p>{text}</p></sec>"


def _make_xml_declaration(encoding):
    return f'<?xml version="1.0" encoding="{encoding}"?>'


_ACCENTED_BODY = make_body_xml("Café naïve über señor déjà vu again.")
_DTD = '<!DOCTYPE article SYSTEM "missing.dtd">'

EDGE_CASE_ARTICLES = {
    "plain.nxml": article(),
    "a/copy.nxml": article(),
    "a/b/y z.nxml": article(VAL_ID),
    "a/%20é+[2]{x}:*.nxml": article(TEST_ID),
    "a/line\nfeed.nxml": article("7"),
    "_hidden/.dot.nxml": article("8"),
    "a/U.NXML": article("9"),
    "a/t.nxml.bak": article("10"),
    "folder.nxml/figure.gif": b"GIF89a\x00\xff",
    "bad/unreadable.nxml": None,
    "bad/empty.nxml": b"",
    "bad/cut.nxml": article()[:-5],
    "bad/noise.nxml": b"\x00\xff\xfe<\x80",
    "bad/prefix.nxml": article(body="<m:sec/>"),
    "bad/entity.nxml": article(body=make_body_xml("&nbsp;"), prolog=_DTD),
    "bad/external.nxml": article(
        body=make_body_xml("&x;"),
        prolog='<!DOCTYPE article [<!ENTITY x SYSTEM "other.xml">]>',
    ),
    "bad/encoding.nxml": article(prolog=_make_xml_declaration("no-such-encoding")),
    "bad/multibyte.nxml": article(prolog=_make_xml_declaration("Shift_JIS")),
    "xml/utf16.nxml": article(
        "11", body=_ACCENTED_BODY, prolog=_make_xml_declaration("UTF-16")
    ).encode("utf-16"),
    "xml/latin.nxml": (
        _make_xml_declaration("ISO-8859-1") + article("12", body=_ACCENTED_BODY)
    ).encode("latin1"),
    "xml/bom.nxml": article("13", body=_ACCENTED_BODY).encode("utf-8-sig"),
    "xml/dtd.nxml": article("14", prolog=_DTD + "<!-- note -->"),
    "xml/namespace.nxml": article("15", root=' xmlns="urn:x"'),
    "xml/entity.nxml": article(
        "16",
        body=make_body_xml(
            "One &lab; two <![CDATA[<three> &]]> four &#x3b2; five\r\nsix."
        ),
        prolog='<!DOCTYPE article [<!ENTITY lab "Unit 9">]>',
    ),
    "xml/deep.nxml": article(
        "17", body="<sec>" * 60 + "<p>a b c d e f g</p>" + "</sec>" * 60
    ),
    "xml/root.nxml": f"<body>{make_article_id_xml('18')}<abstract>{ABSTRACT}</abstract></body>",
    "xml/inside.nxml": article(
        "19", abstract=None, body=f"{BODY}<abstract>{ABSTRACT}</abstract>"
    ),
    "id/none.nxml": article(None, ids=make_article_id_xml("77", "pmid")),
    "id/later.nxml": article(
        "20", ids=make_article_id_xml("2002") + make_article_id_xml("0", "pmid")
    ),
    "id/untyped.nxml": article("21", ids="<article-id>5</article-id>"),
    "id/prefixed.nxml": article(
        "22", ids='<article-id xmlns:x="u" x:pub-id-type="a"/>'
    ),
    "id/empty.nxml": article("", ids=make_article_id_xml("23")),
    "id/padded.nxml": article(" 1001\xa0", ids=make_article_id_xml("0", "pmid")),
    "id/blank.nxml": article(" "),
    "id/lines.nxml": article("\n24\n"),
    "id/tail.nxml": article("<b>x</b>25<!-- c -->26"),
    "id/version.nxml": article(
        TRAIN_ID, body=_ACCENTED_BODY, ids=make_article_id_xml("10.1/A", "doi")
    ),
    "id/linked.nxml": article(
        VAL_ID,
        ids=make_article_id_xml(" 10.1/a", "doi") + make_article_id_xml("77", "pmid"),
    ),
    "abstract/none.nxml": article("30", abstract=None),
    "abstract/one.nxml": article(
        "31", abstract=make_body_xml("Only one section here.")
    ),
    "abstract/bare.nxml": article("32", abstract="<p>First one.</p><p>Second one.</p>"),
    "abstract/tiny.nxml": article(
        "33", abstract=make_body_xml("abc") + make_body_xml("abcd")
    ),
    "abstract/spaces.nxml": article(
        "34", abstract="<p>aa<i/>bb<i/>cc<i/></p><p>dd</p>"
    ),
    "abstract/comment.nxml": article(
        "35", abstract="<!-- c -->" + make_body_xml("ab<?pi?>cd. Ef")
    ),
    "abstract/teaser.nxml": article("36", ids="<abstract><p>A teaser.</p></abstract>"),
    "abstract/stops.nxml": article(
        "37",
        abstract=make_body_xml(
            'See Fig. 2 (e.g. K. Li et al.) now... "Done." Why?) \U0001d400. End'
        )
        + "<sec><title>Aim.</title><p>Of .5 , then</p></sec>",
    ),
    "body/none.nxml": article("40", body=None),
    "body/bare.nxml": article(
        "41", body="<p>Just a plain paragraph of many words.</p>"
    ),
    "body/five.nxml": article("42", body=make_body_xml("a b c d e")),
    "body/six.nxml": article("43", body=make_body_xml("a\xa0b\N{THIN SPACE}c\td\ne f")),
    "body/gaps.nxml": article("44", body=make_body_xml(". We saw a p of .05 , twice")),
    "body/citations.nxml": article(
        "45",
        body=make_body_xml(
            "See [(<xref>1</xref>)]. And ([<xref>2</xref>]). So<x/>.<x/>)(<x/> a"
        )
        + "<sec>own<title>Role of <i>X</i> in mice</title><p>.</p><p/><fig><label>F</label>"
        "<caption><p>A cell<list><p>lost</p></list></p></caption></fig><title>][</title></sec>",
    ),
    "body/long.nxml": article(
        "46", body=make_body_xml("word " * 120) + make_body_xml("term " * 20)
    ),
}


def as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def make_file_rows(contents_by_path):
    """Build `article_files` rows from a mapping of path to content."""
    return [
        {
            "path": path,
            "journal": path.split("/")[0] if "/" in path else None,
            "modified_at": NOON,
            "content": as_bytes(content),
        }
        for path, content in contents_by_path.items()
    ]


def make_delivery(
    delivery_id, path, offset_hours, content=None, withdrawn=False, delay=1
):
    """Build a delivery row with `modified_at` set `offset_hours` after NOON, or null if None."""
    return {
        "delivery_id": delivery_id,
        "path": path,
        "journal": None,
        "modified_at": (
            None if offset_hours is None else NOON + timedelta(hours=offset_hours)
        ),
        "received_at": NOON + timedelta(hours=(offset_hours or 0) + delay),
        "withdrawn": withdrawn,
        "content": as_bytes(content),
    }


def make_revised_article(pmc_id, word):
    return article(pmc_id, body=make_body_xml(f"This is the {word} text of it."))


EDGE_CASE_DELIVERIES = [
    make_delivery(
        5, "plain.nxml", 0, make_revised_article(TRAIN_ID, "tied"), withdrawn=None
    ),
    make_delivery(
        6, "a/copy.nxml", -1, make_revised_article(TRAIN_ID, "stale"), delay=24
    ),
    make_delivery(7, "xml/latin.nxml", 2, withdrawn=True, delay=24.001),
    make_delivery(8, "xml/bom.nxml", 2, "<cut"),
    make_delivery(9, "xml/dtd.nxml", None, make_revised_article("14", "undated")),
    make_delivery(11, "new/a.nxml", 3, make_revised_article("50", "greater")),
    make_delivery(12, "new/b.nxml", None, make_revised_article("51", "dateless")),
    make_delivery(13, "new/c.pdf", 3, make_revised_article("52", "other")),
    make_delivery(14, "new/d.nxml", 5, article("53", body=None)),
    make_delivery(
        15, "body/long.nxml", 30, make_revised_article("46", "ignored"), withdrawn=True
    ),
    make_delivery(
        10, "new/a.nxml", 3, make_revised_article("50", "smaller"), delay=700
    ),
    make_delivery(
        2, "xml/latin.nxml", 1, make_revised_article("12", "older"), delay=800
    ),
    make_delivery(3, "new/e.nxml", 1, withdrawn=True),
    make_delivery(
        1, "new/e.nxml", 9000, make_revised_article("54", "returned"), delay=-8000
    ),
    make_delivery(11, "new/a.nxml", 3, make_revised_article("50", "greater")),
    make_delivery(8, "xml/bom.nxml", 2, "<cut"),
]


def encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, *parts):
    data = b"".join(parts)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(data)) + data


def encode_feature_entry(name, *values, kind=1):
    return field(
        1,
        field(1, name.encode()),
        field(2, field(kind, *(field(1, v) for v in values))),
    )


def payload(article_text, abstract_text):
    return field(
        1,
        encode_feature_entry("abstract", as_bytes(abstract_text)),
        encode_feature_entry("article", as_bytes(article_text)),
    )


def shard(*payloads):
    return b"".join(struct.pack("<q", len(data)) + data for data in payloads)


_VALID_PAYLOAD = payload("<sec> A b </sec>", "<s> c </s>")
_UNKNOWN_FIELD = encode_varint(9 * 8) + encode_varint(1)

EDGE_CASE_SHARDS = {
    "chunked/train/train-2.bin": shard(
        _VALID_PAYLOAD, _VALID_PAYLOAD, payload("é" * 100, "")
    ),
    "chunked/train/train-10.bin": shard(
        b"", payload(b"\xff", "x\xa0y"), payload(b"\xed\xa0\x80", "")
    ),
    "chunked/train/_hidden.bin": shard(_VALID_PAYLOAD),
    "chunked/train/features.bin": shard(
        field(
            1,
            encode_feature_entry("article", b"one", b"two"),
            encode_feature_entry("abstract"),
            encode_feature_entry("", b"nameless"),
        ),
        field(
            1,
            encode_feature_entry("article", b"first"),
            encode_feature_entry("article", b"last"),
        )
        + _UNKNOWN_FIELD,
        field(1, encode_feature_entry("article", struct.pack("<2f", 0.1, -2), kind=2)),
        field(
            1,
            encode_feature_entry(
                "ids", encode_varint(-1) + encode_varint(2**62), kind=3
            ),
        ),
        field(
            1,
            field(
                1,
                field(2, field(3, b"\x08\x07")),
                _UNKNOWN_FIELD,
                field(1, b"unpacked"),
            ),
        ),
    ),
    "chunked/train/empty.bin": b"",
    "chunked/train/unreadable.bin": None,
    "chunked/train/header.bin": shard(_VALID_PAYLOAD) + b"\x01\x00",
    "chunked/val/negative.bin": shard(_VALID_PAYLOAD)
    + struct.pack("<q", -1)
    + shard(_VALID_PAYLOAD),
    "chunked/val/huge.bin": struct.pack("<q", 2**62) + _VALID_PAYLOAD,
    "chunked/test/cut.bin": shard(_VALID_PAYLOAD, _VALID_PAYLOAD)[:-1],
    "chunked/test/garbled.bin": shard(_VALID_PAYLOAD, b"\x0a\x7f\x00", _VALID_PAYLOAD),
    "chunked/held out/x.bin": shard(_VALID_PAYLOAD),
    "chunked/train/train-3.bin.tmp": shard(_VALID_PAYLOAD),
    "chunked/train/deeper/train-4.bin": shard(_VALID_PAYLOAD),
    "chunked/train/TRAIN-5.BIN": shard(_VALID_PAYLOAD),
}

EDGE_CASE_PROSE = [
    None,
    "",
    " \xa0\n",
    "It fell 3.5% (n=1,200).",
    "We don't re-test; he CANNOT--she can't, it's the dogs' 'bone'.",
    '"Quoted," she said ("twice"). ""x"" <"y">',
    "a < T > b <SEC>x</SEC> < /s\n>",
    "Wait.... what... et al. Dr. K. (Fig. 2) vs.) e.g., 12:30 a:b ,5 ---",
    "x\x1cy\x85z\N{IDEOGRAPHIC SPACE}w\N{ZERO WIDTH SPACE}v \U0001d400. \U0001f600.",
    "<sec><s><t>Aim</t> We re-test. </s> <s>Approx. 5 did.” </s></sec>",
    "<sec> <t>Methods.</t> Cut off. <sec> And </sec",
]

EDGE_CASE_TOKENIZED_TEXTS = [
    None,
    "",
    " \t",
    "<sec> <s> <t> aim </t> one . </s> <s> two . </s> </sec> <sec> <t> aim </t> </sec>",
    "<SEC>\xa0<T> Aim  : </T>\nÉcole one </SEC>",
    "</sec> lost <sec> open <sec> </sec> </sec> <sec> <t> </t> x </sec> <sec> cut",
    "<sec> <t> no end </sec> <sec> x <t> late </t> </sec> <sec> <s> </t> </sec>",
    "<sec> <t> a <s> b </t> c </t> x<sec> <sec>y </sec>z </sec><sec> </sec>",
    "one \N{FULLWIDTH LATIN SMALL LETTER A} \U0001f600 two two",
]

_PMC_IDS = [
    TRAIN_ID,
    TRAIN_ID,
    VAL_ID,
    TEST_ID,
    None,
    "",
    " 07",
    "7\r",
    "a\nb",
    TRAIN_ID,
    "8",
]


def _make_article_rows(texts, abstract_column, full_text_column):
    return [
        {
            "row_id": n,
            "journal": [None, "J", "j", ""][n % 4],
            "file_name": "a.nxml",
            "pmc_id": _PMC_IDS[n % len(_PMC_IDS)],
            abstract_column: texts[n % len(texts)],
            full_text_column: texts[n // len(texts)],
        }
        for n in range(len(texts) ** 2)
    ]


def _make_numbered_rows(key_column, value_column, values):
    return [
        {key_column: 7 * (len(values) - n), value_column: value}
        for n, value in enumerate(values)
    ]


_MANIFEST = [
    None,
    "",
    "a",
    "plain.nxml",
    "plain.nxml",
    "plain.nxml ",
    "PLAIN.nxml",
    "a/U.NXML",
]
_MANIFEST += [
    "_hidden/.dot.nxml",
    "bad/cut.nxml",
    "bad/unreadable.nxml",
    "gone.nxml",
    "x\0y",
]
_MANIFEST += [
    "./plain.nxml",
    "a//copy.nxml",
    "a/../plain.nxml",
    "/plain.nxml",
    "plain.nxml/",
]
_ID_LINES = {
    "train": [
        "pmc8",
        "pmc8",
        "pmc11 ",
        "pmc12\r",
        "pmc30",
        "pmc999",
        "PMC13",
        "13",
        "pmc",
        None,
    ],
    "val": ["pmc1001", "pmc11", "pmc\xa024", "pmc ", ""],
    "test": [f"pmc{VAL_ID}", " pmc14"],
}
_VOCAB_LINES = [
    None,
    "",
    "one",
    "one 0",
    "one 1",
    "two 1",
    "Aim 2",
    " x\t003\r",
    "a b 4",
    "y -5",
]
_VOCAB_LINES += [
    "z 1234567890",
    "w 999999999",
    "v \N{ARABIC-INDIC DIGIT ONE}",
    "<s> 6",
    "gone 7",
]

EDGE_CASE_TABLES = {
    "article_files": make_file_rows(EDGE_CASE_ARTICLES),
    "article_deliveries": EDGE_CASE_DELIVERIES,
    "manifest_lines": _make_numbered_rows("line_no", "path", _MANIFEST),
    "marked_articles": _make_article_rows(EDGE_CASE_PROSE, "abstract", "full_text"),
    "tokenized_articles": _make_article_rows(
        EDGE_CASE_TOKENIZED_TEXTS, "processed_abstract", "processed_full_text"
    ),
    "shard_files": [
        {"path": path, "content": data} for path, data in EDGE_CASE_SHARDS.items()
    ],
    "released_ids": [
        {"split": split, "id_line": line}
        for split, lines in _ID_LINES.items()
        for line in lines
    ],
    "released_vocab": _make_numbered_rows("line_no", "vocab_line", _VOCAB_LINES),
    "documents": _make_numbered_rows("doc_id", "text", EDGE_CASE_PROSE),
}

_COLUMN_TYPES = {
    **dict.fromkeys(["row_id", "doc_id", "line_no", "delivery_id"], pa.int64()),
    **dict.fromkeys(["modified_at", "received_at"], pa.timestamp("us")),
    "withdrawn": pa.bool_(),
    "content": pa.binary(),
}


def create_arrow_table(table_name, rows):
    """Create an Arrow table from rows, using the schema of the named input table."""
    schema = pa.schema(
        {
            column: _COLUMN_TYPES.get(column, pa.string())
            for column in EDGE_CASE_TABLES[table_name][0]
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
