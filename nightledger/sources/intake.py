"""Parse and validate raw feed content into staging rows. An invalid value rejects its whole file, but no others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightledger.functions.literals import literal
from nightledger.functions.text import WHITE_SPACE, split_fields, strip
from nightledger.functions.times import file_date
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.skew import skew_aware_join
from nightledger.schemas import FILE_SCHEMA, STAGING_SCHEMAS, TRANSACTION_SCHEMA
from nightledger.sources import xlsx
from nightledger.sources.feeds import CSV, TRANSACTION_FEED, Feed, Field
from nightledger.storage.scratch import checkpointed, materialize_to_parquet

IS_ACCEPTED = "status = 'accepted'"


class FeedBatch:
    """A batch of feed files, parsed and validated once. ``raw_df`` is the output of ``DropFolder.read``."""

    def __init__(self, raw_df: DataFrame, feed: Feed) -> None:
        self.feed = feed
        self._records = checkpointed(_parse_and_validate(_records(raw_df, feed), feed))

    def verdicts(self) -> DataFrame:
        """Return the validation ``status``, ``staged_rows`` and rejection ``reason`` for each non-empty file."""
        file_stats_df = aggregate(
            self._records,
            ["file_name"],
            "min(position) AS header_position",
            "max(if(problem IS NULL, NULL, struct(position, problem))) AS last_problem",
            "max(damage) AS damage",
            "count(*) - 1 AS data_rows",
        )
        reason_expr = "coalesce(damage, if(last_problem.position > header_position, last_problem.problem, NULL))"
        if self.feed.dated:
            reason_expr = f"if({file_date('file_name')} IS NULL, 'the name does not end in a real date', {reason_expr})"
        return file_stats_df.selectExpr("*", f"{reason_expr} AS reason").selectExpr(
            f"{literal(self.feed.prefix)} AS feed",
            "file_name",
            "if(reason IS NULL, 'accepted', 'rejected') AS status",
            "if(reason IS NULL, data_rows, 0L) AS staged_rows",
            "reason",
            "header_position",
        )

    def faults(self) -> DataFrame:
        """Return (file_name, position, problem) for every invalid data row, so the sender can correct it."""
        headers_df = aggregate(
            self._records, ["file_name"], "min(position) AS header_position"
        )
        invalid_df = skew_aware_join(
            self._records.where("problem IS NOT NULL"), headers_df, "file_name"
        )
        return invalid_df.where("position > header_position").select(
            "file_name", "position", "problem"
        )

    def rows(self, file_status_df: DataFrame | None = None) -> DataFrame:
        """Return the data rows of accepted files. Pass ``file_status_df`` to reuse materialized :meth:`verdicts`."""
        file_status_df = (
            materialize_to_parquet(self.verdicts())
            if file_status_df is None
            else file_status_df
        )
        accepted_df = file_status_df.where(
            f"{IS_ACCEPTED} AND feed = {literal(self.feed.prefix)}"
        )
        headers_df = accepted_df.selectExpr(
            "file_name", "header_position", f"{file_date('file_name')} AS update_dt"
        )
        data_df = self._records.join(headers_df, "file_name").where(
            "position > header_position"
        )
        return data_df.selectExpr(
            *STAGING_SCHEMAS[self.feed.staging_table].fieldNames()
        )


def audit_files(listing_df: DataFrame, feed_batches: Sequence[FeedBatch]) -> DataFrame:
    """Return an audit row for every listed file. Files that match none of the given feeds are marked as ignored."""
    feed_cases = " ".join(
        f"WHEN file_kind = '{feed.kind}' AND {feed.owns_name} THEN {literal(feed.prefix)}"
        for feed in (batch.feed for batch in feed_batches)
    )
    file_status_df = union_all(batch.verdicts() for batch in feed_batches)
    return (
        listing_df.selectExpr("*", f"CASE {feed_cases} END AS feed")
        .join(file_status_df, ["feed", "file_name"], "left")
        .selectExpr(
            *FILE_SCHEMA.fieldNames(),
            "feed",
            "coalesce(status, if(feed IS NULL, 'ignored', 'rejected')) AS status",
            "coalesce(staged_rows, 0L) AS staged_rows",
            "if(feed IS NOT NULL AND header_position IS NULL, 'the file is empty', reason) AS reason",
            "header_position",
        )
        .hint("rebalance")
    )


def align_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse transaction files by header name, regardless of column order or count.

    No file is rejected: invalid values become null and are counted in ``bad_values``.
    """
    fields = TRANSACTION_FEED.fields
    records_df = checkpointed(_records(lines_df, TRANSACTION_FEED))
    headers_df = aggregate(
        records_df,
        ["file_name"],
        "min(position) AS header_position",
        "min_by(cells, position) AS names",
    )
    column_indexes_df = headers_df.selectExpr(
        "* EXCEPT (names)", f"transform(names, name -> {strip('name')}) AS names"
    ).selectExpr(
        "file_name",
        "header_position",
        *(
            f"int(array_position(names, '{field.header or field.name}')) - 1 AS {field.name}_at"
            for field in fields
        ),
    )
    trimmed_df = (
        records_df.join(materialize_to_parquet(column_indexes_df), "file_name")
        .where("position > header_position")
        .selectExpr(
            "file_name",
            *(_stripped_cell_expr(field, f"{field.name}_at") for field in fields),
        )
    )
    parsed_df = trimmed_df.selectExpr(
        "*",
        *(f"{field.parse(f'{field.name}_text')} AS {field.name}" for field in fields),
    )
    invalid_count_expr = " + ".join(
        f"int({_parse_failure_predicate(field)})" for field in fields
    )
    return parsed_df.selectExpr(
        *TRANSACTION_SCHEMA.fieldNames(),
        "file_name",
        f"{invalid_count_expr} AS bad_values",
    )


def _records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Split each non-blank line or sheet row into ``cells``. The first record of each file is its header."""
    feed_df = raw_df.where(feed.owns_name)
    if feed.kind != CSV:
        return feed_df.mapInArrow(xlsx.decode_workbooks, xlsx.RECORD_COLUMNS)
    read_error_expr = """CASE WHEN line IS NULL THEN 'the file is unreadable'
                     WHEN NOT is_valid_utf8(line) THEN 'the file is not valid UTF-8' END AS damage"""
    non_blank_df = feed_df.where(
        f"line IS NULL OR line RLIKE {literal(f'[^{WHITE_SPACE}]')}"
    )
    return non_blank_df.selectExpr(
        "file_name", "position", f"{split_fields('line')} AS cells", read_error_expr
    )


def _parse_and_validate(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse cells by position and report each record's first validation error in ``problem``."""
    field_count = len(feed.fields)
    trimmed_df = records_df.selectExpr(
        "*",
        *(_stripped_cell_expr(field, index) for index, field in enumerate(feed.fields)),
    )
    parsed_df = trimmed_df.selectExpr(
        "*", *(_typed(field, index) for index, field in enumerate(feed.fields))
    )
    error_cases = " ".join(
        f"WHEN {_parse_failure_predicate(field)} THEN '{field.name} {field.breach}'"
        for field in feed.fields
    )
    error_expr = f"CASE WHEN size(cells) > {field_count} THEN 'a row has over {field_count} fields' {error_cases} END AS problem"
    return parsed_df.selectExpr(
        "file_name",
        "position",
        *(field.name for field in feed.fields),
        "damage",
        error_expr,
    )


def _stripped_cell_expr(field: Field, index: int | str) -> str:
    return f"{strip(f'get(cells, {index})')} AS {field.name}_text"


def _typed(field: Field, index: int) -> str:
    value_expr = field.parse(f"{field.name}_text")
    if field.parse_number:
        value_expr = f"if(get(numeric, {index}), {field.parse_number(f'{field.name}_text')}, {value_expr})"
    return f"{value_expr} AS {field.name}"


def _parse_failure_predicate(field: Field) -> str:
    return f"{field.name}_text IS NOT NULL AND {field.name} IS NULL"
