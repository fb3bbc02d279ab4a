from datetime import datetime

from pyspark.sql import functions as F

from loadbay.functions import times, xml_writer
from loadbay.functions.registry import register_sql_helpers
from loadbay.functions.xml_reader import AllElements, with_xml_fields
from tests.support.results import values


def texts(spark, *inputs):
    return spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast("array<string>")).alias("text")
    )


def evaluate_sql(spark, sql, *inputs):
    return [row[0] for row in texts(spark, *inputs).selectExpr(sql).collect()]


def test_helpers_can_be_called_from_sql(spark):
    register_sql_helpers(spark)
    valid_inputs = (None, "", " 12 ", "1e3", "+7", ".5", "3.")
    invalid_inputs = ("12a", "1,200", "NaN", " ", ".", "1\n", "٣")
    assert set(evaluate_sql(spark, "is_number(text)", *valid_inputs)) == {1}
    assert set(evaluate_sql(spark, "is_number(text)", *invalid_inputs)) == {0}
    assert evaluate_sql(spark, "site_code(text)", "GW", "ge", None) == [
        "GW",
        "AV",
        "AV",
    ]
    assert evaluate_sql(spark, "xml_escape(text)", "&lt;'\"", "") == [
        "&amp;lt;&apos;&quot;",
        None,
    ]


def test_timestamp_parsing_is_strict_and_timezone_independent(spark):
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    assert evaluate_sql(spark, times.parse_log_timestamp("text"), "20240310_0230") == [
        datetime(2024, 3, 10, 2, 30)
    ]
    invalid = (
        "20230229_1200",
        "20240630_2400",
        "2024063_1200",
        "20240630_1200 ",
        "00000101_0000",
    )
    assert set(evaluate_sql(spark, times.parse_log_timestamp("text"), *invalid)) == {
        None
    }
    round_trip_sql = times.format_log_timestamp(times.parse_log_timestamp("text"))
    assert evaluate_sql(spark, round_trip_sql, "20240310_0230") == ["20240310_0230"]


def test_xml_round_trip_preserves_text(spark):
    xml_df = texts(spark, "a & b", "<![CDATA[x]]>", "&amp;", "\"'", "é😀").withColumn(
        "xml", xml_writer.element("A", xml_writer.field_elements(B="text"))
    )
    for text, parsed in values(
        with_xml_fields(xml_df, "xml", {"read": "A/B"}), "text", "read"
    ):
        assert parsed == text


def test_decimals_are_written_in_plain_notation_without_ansi_mode(spark, configure):
    configure("spark.sql.ansi.enabled", False)
    xml_df = spark.range(1).select(
        xml_writer.field_elements(W="CAST(0 AS DECIMAL(38, 8))", N="NULL")
    )
    assert xml_df.first()[0] == "<W>0.00000000</W><N></N>"


def test_xml_parsing_is_strict_and_case_sensitive_but_ignores_namespaces(spark):
    cases = {
        "<A><B><C> 1 </C><C>2</C></B><B/></A>": (True, ["1", None]),
        '<x:A xmlns:x="u"><x:B><C k="v">1</C></x:B></x:A>': (True, ["1"]),
        "<A><B><C>a<!-- b --><![CDATA[<]]>&#99;</C></B></A>": (True, ["a<c"]),
        "<A><b><C>1</C></b></A>": (True, []),
        "<Z><B><C>1</C></B></Z>": (True, []),
        "<A><B><C>1</C></B></A>junk": (False, []),
        "<A><B><C>1 & 2</C></B></A>": (False, []),
        '<!DOCTYPE A [<!ENTITY e SYSTEM "file:///made/up">]><A><B><C>&e;</C></B></A>': (
            False,
            [],
        ),
        "": (False, []),
        None: (False, []),
    }
    parsed_df = with_xml_fields(
        texts(spark, *cases), "text", {"b": AllElements("A/B", {"c": "C"})}
    )
    rows = parsed_df.select("text", "well_formed", "b.c").collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == cases


def test_xml_with_invalid_utf8_is_malformed(spark):
    # 0xFF is deliberate: this byte never occurs in valid UTF-8.
    df = spark.sql("SELECT '<A>' || CAST(X'FF' AS STRING) || '</A>' AS text")
    assert values(with_xml_fields(df, "text", {"a": "A"}), "well_formed") == [False]
