"""Test the rejection of invalid records. The malformed lines are synthetic."""

from itertools import product

from tallyrank.operators.articles import records
from tests.builders import make_df
from tests.comparison import assert_rows


def test_validation_prefilter_misses_no_invalid_records(spark):
    ids = ["7", "+7", " 7", "7x", "", "9" * 18, "9" * 19, "\u0667"]
    line_parts = product(
        ids, ["", "\t", "\tT", "\t" + "T" * 500], ["", "\t"], ["", "\t", "\t\t", "\tx"]
    )
    dump = make_df(
        spark,
        "line_id bigint, line string",
        enumerate([None, *map("".join, line_parts)]),
    )
    expected = (
        records.parse_records(dump)
        .where("reason IS NOT NULL")
        .select("line_id", "reason")
    )
    assert_rows(
        records.rejected_lines(dump).select("line_id", "reason"), expected.collect()
    )
    assert ("7\tT\t\tx",) in dump.where(~records.needs_validation()).select(
        "line"
    ).collect()
