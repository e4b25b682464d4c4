"""Parsing of raw CSV export files into typed petition records plus a quarantine.

Each export file arrives whole in one row. Splitting it into records must follow
quotes across line breaks, so that step runs per file in Python (a short tokenizer,
see :func:`split_records`) inside ``mapInPandas``; Spark spreads the files over tasks.
Everything after the split — mapping fields by header name, typing with a declared
schema, the validity rules and the quarantine — is built-in Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlab.sources.tables import POST_COLUMNS

# One CSV token: a quoted field part (its closing quote may be missing at the end of
# the file), an unquoted field part, a comma, or a record end (LF or CR LF).
_TOKEN = re.compile(
    r'"((?:[^"]|"")*)("?)'
    r'|((?:[^,\r\n"]|\r(?!\n))(?:[^,\r\n]|\r(?!\n))*)'
    r"|(,)"
    r"|(\r?\n)")

RAW_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()),
     T.StructField("exported_us", T.LongType()),
     T.StructField("record_no", T.IntegerType()),
     T.StructField("n_fields", T.IntegerType()),
     T.StructField("terminated", T.BooleanType())]
    + [T.StructField(f"raw_{c}", T.StringType()) for c in POST_COLUMNS])

RECORD_COLUMNS = ["export_id", "exported_at", "record_no"] + POST_COLUMNS

_INT = "\\A-?[0-9]+\\z"
_DATE = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
REJECT_ORDER = ("unterminated_quote", "field_count", "article_id", "votes", "start", "end", "answered")


def split_records(body: str) -> Iterator[tuple[list[str], bool]]:
    """Yield ``(fields, terminated)`` for every record of one CSV file, header first.

    Fields are comma separated; a field starting with a double quote runs to the
    matching quote, may span lines, and a doubled quote inside it is one quote.
    Records end at LF or CR LF outside quotes. A leading byte-order mark is ignored.
    When the file ends inside a quoted field, that last record has ``terminated=False``.
    """
    if body.startswith("﻿"):
        body = body[1:]
    record: list[str] = []
    field: list[str] = []
    open_record = False
    for m in _TOKEN.finditer(body):
        quoted, closing, text, comma, newline = m.groups()
        if quoted is not None:
            field.append(quoted.replace('""', '"'))
            open_record = True
            if not closing:
                record.append("".join(field))
                yield record, False
                return
        elif text is not None:
            field.append(text)
            open_record = True
        elif comma is not None:
            record.append("".join(field))
            field = []
            open_record = True
        else:
            record.append("".join(field))
            yield record, True
            record, field, open_record = [], [], False
    if open_record:
        record.append("".join(field))
        yield record, True


_RECORDS_PER_CHUNK = 10_000


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of each file, yielded in chunks so memory holds one chunk at a time."""
    columns = RAW_SCHEMA.fieldNames()
    for pdf in batches:
        for export_id, exported_us, body in zip(pdf["export_id"], pdf["exported_us"], pdf["body"]):
            records = split_records(body or "")
            header = next(records, None)
            if header is None:
                continue
            index = {name: i for i, name in enumerate(header[0])}
            positions = [index.get(c) for c in POST_COLUMNS]
            out: list[tuple] = []
            for no, (fields, terminated) in enumerate(records, start=1):
                values = [fields[p] if p is not None and p < len(fields) else None for p in positions]
                out.append((int(export_id), int(exported_us), no, len(fields), terminated, *values))
                if len(out) >= _RECORDS_PER_CHUNK:
                    yield pd.DataFrame.from_records(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame.from_records(out, columns=columns)


def raw_records(exports: DataFrame) -> DataFrame:
    """Every record of every export file as strings mapped by header name."""
    files = exports.select("export_id", F.unix_micros("exported_at").alias("exported_us"), "body")
    return (files.mapInPandas(_parse_files, RAW_SCHEMA)
                 .withColumn("exported_at", F.timestamp_micros("exported_us")).drop("exported_us"))


def _is_int(c: str) -> F.Column:
    return F.col(c).rlike(_INT) & F.expr(f"try_cast({c} as bigint)").isNotNull()


def _date(c: str) -> F.Column:
    return F.when(F.col(c).rlike(_DATE), F.expr(f"try_to_date({c}, 'yyyy-MM-dd')"))


def checked_records(raw: DataFrame) -> DataFrame:
    """Raw records with typed fields and ``reason``: the first rule broken, null when valid."""
    r = raw.select("export_id", "exported_at", "record_no", "n_fields", "terminated",
                   *[F.col(f"raw_{c}").alias(c) for c in POST_COLUMNS])
    start_d, end_d = _date("start"), _date("end")
    reason = (F.when(~F.col("terminated"), "unterminated_quote")
               .when(F.col("n_fields") != len(POST_COLUMNS), "field_count")
               .when(~_is_int("article_id"), "article_id")
               .when(~_is_int("votes"), "votes")
               .when(start_d.isNull(), "start")
               .when((F.col("end") != "") & end_d.isNull(), "end")
               .when(~F.col("answered").isin("0", "1"), "answered"))
    return r.select(
        "export_id", "exported_at", "record_no", reason.alias("reason"),
        F.expr("try_cast(article_id as bigint)").alias("article_id"),
        start_d.alias("start"),
        F.when(F.col("end") != "", end_d).alias("end"),
        F.expr("try_cast(answered as int)").alias("answered"),
        F.expr("try_cast(votes as bigint)").alias("votes"),
        "category", "title", "content")


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("export_id", "record_no", "reason")


# Executors need not have this package installed: the per-file parser travels with
# the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
