"""Small test corpora. All texts, addresses and chat turns are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchbook.llm.corpus import SCHEMAS
from watchbook.operators.frames import from_tuples

SYLLABLES = {
    "en": "th he in er an ing ly wh".split(),
    "de": "sch ung ein ich keit ü pf zu".split(),
    "fr": "eau é oi ment ç eux ai que".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÉCOLE école İ \N{KELVIN SIGN} no\N{NO-BREAK SPACE}break \x85 \x1c \x00 😀 日本語   end",
    "#*$%&|<> a\na\n\n \na\r\na \n",
    "la " * 300,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def table(spark, name_or_schema, rows):
    return from_tuples(spark, rows, SCHEMAS.get(name_or_schema, name_or_schema))


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(spark, "documents", [(*row, len(row[1] or "")) for row in padded_rows])


def with_edge_case_rows(rows):
    """Append edge-case texts, a duplicate row, a duplicate ID and null IDs to (ID, text) rows."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 9000))
    edge_cases += [
        rows[0],
        (rows[1][0], generate_text("same id", 70)),
        (None, rows[2][1]),
        (None, None),
    ]
    return [*rows, *edge_cases]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    names = (*names, "_doc", "_key", "a.b")
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def records(df):
    return df.toArrow().to_pylist()


def positions_to_spans(positions):
    """Merge a set of positions into sorted, half-open spans of consecutive values."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def sort_rows(rows):
    return sorted(rows, key=repr)


def save(folder, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, folder / f"{table_name}.parquet")
