"""Readers for the signal programs and switching schedules in a study's XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import parse_seconds_sql, parse_number
from turnwise.sources.study_files import (
    ParseResult,
    attribute,
    find_malformed_files,
    children,
    parse_xml_elements,
)


def read_signal_phases(files: DataFrame) -> ParseResult:
    """Parse actuated and NEMA programs into one row per phase, with program parameters as `key=value;...`."""
    elements = parse_xml_elements(files, {"signals": ("tlLogic",)})
    key_sql = attribute("key", "param")
    value_sql = attribute("value", "param")
    pairs_sql = f"""filter(
        transform({children("param")}, param -> struct({key_sql} AS key, {value_sql} AS value)),
        pair -> pair.key IS NOT NULL AND pair.value IS NOT NULL)"""
    params_sql = """array_join(transform(array_sort(array_distinct(pairs.key)),
        key -> concat(key, '=', element_at(filter(pairs, pair -> pair.key = key), -1).value)), ';')"""
    phases = (
        elements.withColumn("pairs", F.expr(pairs_sql))
        .withColumn("params", F.expr(params_sql))
        .selectExpr("*", f"posexplode({children('phase')}) AS (phase_idx, phase)")
        .select(
            "file_id",
            F.col("position").alias("logic_idx"),
            "phase_idx",
            F.expr(attribute("id")).alias("code"),
            F.expr(attribute("type")).alias("controller"),
            F.expr(attribute("programID")).alias("program_id"),
            parse_number(attribute("offset")).alias("offset_s"),
            parse_number(attribute("duration", "phase")).alias("duration_s"),
            F.expr(attribute("state", "phase")).alias("state"),
            parse_number(attribute("minDur", "phase")).alias("min_dur"),
            parse_number(attribute("maxDur", "phase")).alias("max_dur"),
            *(
                parse_number(attribute(name, "phase")).alias(name)
                for name in ("vehext", "yellow", "red")
            ),
            F.expr(attribute("name", "phase")).alias("phase_name"),
            "params",
        )
    )
    return ParseResult(phases, find_malformed_files(elements))


def read_signal_schedules(files: DataFrame) -> ParseResult:
    """Parse schedules into one row per intersection `code` bound in the same file; `code` is null if unbound."""
    elements = parse_xml_elements(files, {"signals": ("WAUT", "wautJunction")})
    switch_sql = f"struct({parse_seconds_sql(attribute('time', 'item'))} AS time_s, {attribute('to', 'item')} AS program_id)"
    schedules = elements.filter("tag = 'WAUT'").selectExpr(
        "file_id",
        f"{attribute('id')} AS schedule_id",
        f"{parse_seconds_sql(attribute('refTime'))} AS ref_time_s",
        f"{parse_seconds_sql(attribute('period'))} AS period_s",
        f"{attribute('startProg')} AS start_program",
        f"transform({children('wautSwitch')}, item -> {switch_sql}) AS switches",
    )
    bindings = (
        elements.filter("tag = 'wautJunction'")
        .selectExpr(
            "file_id",
            f"{attribute('wautID')} AS schedule_id",
            f"{attribute('junctionID')} AS code",
        )
        .dropna()
        .distinct()
    )
    return ParseResult(
        schedules.join(bindings, ["file_id", "schedule_id"], "left"),
        find_malformed_files(elements),
    )
