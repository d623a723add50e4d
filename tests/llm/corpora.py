"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_INT, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": dict(doc_id=_INT, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_INT),
    "benchmark": dict(item_id=_INT, text=_TEXT),
    "labels": dict(doc_id=_INT, quality=pa.int32(), toxic=pa.int32()),
    "pages": dict(page_id=_INT, url=_TEXT, html=_TEXT),
}


def generate_prose(seed, n_words=60):
    """Generate text that passes the quality rules. Different seeds share no passages."""
    rng = random.Random(seed)
    letters = "abdefgiklmnoprstuvé"
    words = ("".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words))
    return " ".join("the" if n % 7 == 3 else word for n, word in enumerate(words))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split(" "))
    )


FOOTER = "All rights are reserved by the owner."
QUESTION = generate_prose("question", 30)
LONG_TEXT = "\n".join(generate_prose(f"long {n}", 400) for n in range(100))

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (None, generate_prose(1)),
    (None, generate_prose(1)),
    (None, None),
    (None, f"{QUESTION}\n{FOOTER}"),
    (-7, generate_prose(1)),
    (6, generate_prose(1)),
    (7, generate_prose(2)),
    (7, generate_prose(2)),
    (7, f"{generate_prose(3)}\n{FOOTER}"),
    (8, f"{FOOTER}\n{replace_words(generate_prose(2), 59)}\n\n  {FOOTER.upper()}\r"),
    (9, FOOTER),
    (2**62, f"{FOOTER}\n{generate_prose(4)}\n{FOOTER}"),
    (10, f"{generate_prose(5)} {QUESTION.upper()}!"),
    (11, f"{LONG_TEXT} {QUESTION}"),
    (12, replace_words(LONG_TEXT, 5000, 20000)),
    (13, "a" * 50_000),
    (14, "ha " * 5000),
    (15, "İstanbul ΣΑΣ J̌ é 😀 漢字 x  y\x00\x1c\x85z " * 9),
    (16, "it's <|endoftext|>'s <|ENDOFTEXT|>  we'll 've 1'd\n\n  two words  "),
    (
        17,
        "é jo.x@example.com_b@c.d 10.0.0.256 10.0.0.1.2 4111 1111 1111 1111, +1 (555) 010-0199",
    ),
    (18, f"{generate_prose(6, 9)} " * 2 + generate_prose(7, 42)),
    (19, f"{generate_prose(8, 9)} " * 2 + generate_prose(9, 41)),
]

_PAGE = f"<p>{generate_prose(10, 200)}</p>"
EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, ["en", None, "zz"][n % 3], None, None)
        for n, (doc_id, text) in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        (2, QUESTION),
        (2, QUESTION),
        (10, QUESTION[20:]),
        (3, "Two, words?"),
        (4, "ha " * 20),
        (5, None),
        (6, "?!"),
        (7, "one"),
        (8, " ".join(generate_prose(4).split()[5:16])),
        (None, generate_prose(3)),
    ],
    "labels": [
        (1, None, 1),
        (4, 1, None),
        (None, 0, 1),
        (7, 1, 0),
        (7, 1, 1),
        (13, 0, 0),
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x y\r\nWARC-Type: revisit WARC/1.1", _PAGE),
        (5, "http://a.example/é", _PAGE),
        (5, "http://a.example/é", _PAGE),
        (None, "http://b.example/", _PAGE),
        (None, "http://b.example/", "é" * 700),
        (6, "http://c.example/", "é" * 500),
        (7, "http://c.example/", "é" * 500),
        (8, "http://c.example/", "x" * 999),
        (9, "http://c.example/", "x" * 999),
        (-10, "http://d.example/", "\r\n\r\nWARC/1.1\r\n" + LONG_TEXT),
    ],
}


@dataclass(frozen=True)
class Corpus:
    """A directory containing the four input tables as Parquet files."""

    folder: Path

    @classmethod
    def write(cls, folder, tables):
        for name, columns in SCHEMAS.items():
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    def rows(self, table_name, *columns):
        table = pq.read_table(
            self.folder / f"{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*table.to_pydict().values()))

    def texts(self):
        return self.rows("documents", "doc_id", "text")

    def run(self, spark, query):
        return query(spark, str(self.folder))

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(statement).fetchall()


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` pairs."""
    table = pa.Table.from_pylist(
        [dict(doc_id=doc_id, text=text) for doc_id, text in rows],
        pa.schema(dict(doc_id=_INT, text=_TEXT)),
    )
    return spark.createDataFrame(table)
