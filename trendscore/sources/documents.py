"""Scans of the event-document store and the wide-column event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators.evidence import parse_pub_date


def _ts_text(value) -> str:
    return times.as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")


def documents_in_range(docs: DataFrame, lo, hi) -> DataFrame:
    """Documents with lo < pub_date <= hi, whole rows.

    The stored ``yyyy-MM-dd HH:mm:ss`` text sorts like time, so the range is
    first applied to the stored column, where Parquet statistics prune row
    groups, and then re-checked on the parsed instant.
    """
    lo_text, hi_text = _ts_text(lo), _ts_text(hi)
    pub = parse_pub_date("pub_date")
    return docs.where(
        (F.col("pub_date") > F.lit(lo_text))
        & (F.col("pub_date") <= F.lit(hi_text))
        & (pub > times.to_ntz(lo))
        & (pub <= times.to_ntz(hi))
    )


def _array_size(c: Column) -> Column:
    return F.when(c.isNull(), 0).otherwise(F.size(c)).cast("int")


def document_range_scan(docs: DataFrame, lo, hi) -> DataFrame:
    """event_id, parsed pub_date and the indication count of documents in (lo, hi]."""
    return documents_in_range(docs, lo, hi).select(
        "event_id",
        parse_pub_date("pub_date").alias("pub_date"),
        _array_size(F.col("indications")).alias("n_indications"),
    )


def document_table_scan(docs: DataFrame) -> DataFrame:
    """All documents: text date, element counts and the distinct alerts they mention."""
    present = F.filter("indications", lambda x: x.isNotNull())
    n_rules = F.aggregate(
        present,
        F.lit(0),
        lambda acc, x: acc + F.when(x.getField("rules").isNull(), 0).otherwise(F.size(x.getField("rules"))),
    )
    alert_ids = F.array_sort(
        F.array_distinct(
            F.filter(F.transform(present, lambda x: x.getField("alertEventId")), lambda a: a.isNotNull())
        )
    )
    return docs.select(
        "event_id",
        "pub_date",
        _array_size(F.col("indications")).alias("n_indications"),
        F.coalesce(n_rules, F.lit(0)).cast("int").alias("n_rules"),
        F.coalesce(alert_ids, F.array().cast("array<string>")).alias("alert_ids"),
    )


def wide_column_scan(
    rows: DataFrame,
    start_key: str = "",
    end_key: str = "",
    families: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows with start <= row_key < end (all rows if a bound is empty), cells projected.

    A cell ``family:qualifier`` is kept when its family is listed, except that a
    listed family that also has listed columns keeps only those columns; a
    listed column is kept even when its family is not listed.  Without families
    and columns all cells are kept.  Rows left with no cell are dropped.  Row keys
    compare byte by byte, like the store, and the range reaches the Parquet scan.
    """
    families = list(families or [])
    columns = list(columns or [])
    narrowed = sorted({c.split(":", 1)[0] for c in columns} & set(families))
    df = rows
    if start_key and end_key:
        df = df.where((F.col("row_key") >= start_key) & (F.col("row_key") < end_key))

    def keep(k: Column, _v: Column) -> Column:
        fam = F.substring_index(k, ":", 1)
        in_family = fam.isin(families) if families else F.lit(False)
        is_column = k.isin(columns) if columns else F.lit(False)
        is_narrowed = fam.isin(narrowed) if narrowed else F.lit(False)
        return (in_family & ~is_narrowed) | is_column

    cells = F.map_filter("cells", keep) if families or columns else F.col("cells")
    return df.select("row_key", cells.alias("cells")).where(F.size("cells") > 0)


# Cells of an event row that have a column of their own in the typed table.
EVENT_CELLS = {
    "title": "cf:title",
    "pub_date": "cf:pub_date",
    "source": "cf:source",
    "alert_event_id": "cf:alert_id",
    "lang": "info:lang",
    "crawler": "info:crawler",
}


def event_table(rows: DataFrame) -> DataFrame:
    """Every event row that has a cell: known cells as typed columns, the rest as ``other_cells``.

    A missing cell is null and an empty one stays empty; a date that cannot be read is null.
    """
    typed = {name: F.col("cells")[cell] for name, cell in EVENT_CELLS.items()}
    typed["pub_date"] = times.lenient_timestamp(typed["pub_date"])
    others = F.map_filter("cells", lambda cell, _: ~cell.isin(*EVENT_CELLS.values()))
    return wide_column_scan(rows).select(
        "row_key", *[value.alias(name) for name, value in typed.items()], others.alias("other_cells")
    )
