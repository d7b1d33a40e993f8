import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from vellum.plans import classification as C
from vellum.plans import classification_sql as S
from vellum.sources import pages

KEY = ["source_file", "line_no"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (C.split_page_fields, S.SPLIT_PAGE_FIELDS_SQL, KEY),
        (C.strip_field_quotes, S.STRIP_FIELD_QUOTES_SQL, KEY),
        (C.parse_page_records, S.PARSE_PAGE_RECORDS_SQL, KEY),
        (C.clamp_negative_features, S.CLAMP_NEGATIVE_FEATURES_SQL, KEY),
        (C.category_index, S.CATEGORY_INDEX_SQL, ["category"]),
        (C.one_hot_features, S.ONE_HOT_FEATURES_SQL, KEY),
        (C.standardize_features, S.STANDARDIZE_FEATURES_SQL, KEY),
        (C.column_summary, S.COLUMN_SUMMARY_SQL, ["dim"]),
    ],
)
def test_matches_check_sql(spark, request, which, job, sql, key):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), source, sql, key)


def _lines(spark, lines):
    rows = [("f.tsv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _record(features, label="1", category="news", url_id="7"):
    fields = ["http://x.example/a", url_id, '{""t"":""b""}', category] + features + [label]
    return "\t".join(f'"{f}"' for f in fields)


FEATURES = ["0.5", "?", "-2", "1e-3"] + ["0"] * 18


def test_parse_rules_on_made_up_lines(spark):
    # Lines made up for this test: valid, padded, header, blank and several broken ones.
    lines = [
        _record(FEATURES),
        "  \t" + _record(FEATURES, label="0") + "\t\r",
        "\t".join(['"url"', '"urlid"'] + ['"x"'] * 25),
        "   ",
        _record(FEATURES, label="?"),
        _record(FEATURES[:-1] + ["abc"]),
        _record(FEATURES, url_id="7.5"),
        _record(FEATURES)[:40],
    ]
    classified = pages.classify_lines(_lines(spark, lines))
    recs = {r["line_no"]: r for r in pages.records_from(classified).collect()}
    assert sorted(recs) == [1, 2]
    assert recs[1]["label"] == 1.0 and recs[2]["label"] == 0.0
    assert recs[1]["features"][:4] == [0.5, 0.0, -2.0, 0.001]
    assert recs[1]["category"] == "news" and recs[1]["url_id"] == 7
    rejects = {r["line_no"]: r["reason"] for r in pages.rejects_from(classified).collect()}
    assert sorted(rejects) == [5, 6, 7, 8]
    assert "label" in rejects[5] and "feature" in rejects[6] and "url id" in rejects[7] and "fields" in rejects[8]


def test_split_keeps_inner_empty_fields_and_quotes(spark):
    # A made-up line with an empty inner field and doubled quotes.
    df = pages.split_lines(_lines(spark, [' "a"\t\t"b""c"\t \n']))
    row = df.first()
    assert row["fields"] == ['"a"', "", '"b""c"'] and row["n_fields"] == 3
    assert pages.unquote(df).first()["fields"] == ["a", "", "bc"]


def test_parse_writes_records_and_quarantine_idempotently(spark, odd):
    from vellum.session import latest_run

    first = C.parse_page_records(spark, odd).collect()
    second = C.parse_page_records(spark, odd).collect()
    assert sorted(first) == sorted(second)
    quarantine = spark.read.parquet(f"{latest_run(spark, 'parse_page_records', odd)}/quarantine")
    assert quarantine.count() > 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_line_ends_inside_features_and_overflow_go_to_quarantine(spark):
    """Numbers made up for the test: two with line ends, one too large for a double."""
    bad = ["0.5\r", "0.5\u0085", "1e999", "-1e999"]
    lines = [_record(FEATURES)] + [_record([x] + FEATURES[1:]) for x in bad]
    classified = pages.classify_lines(_lines(spark, lines))
    assert [r["line_no"] for r in pages.records_from(classified).collect()] == [1]
    assert sorted(r["line_no"] for r in pages.rejects_from(classified).collect()) == [2, 3, 4, 5]
