"""The input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnwise.session import read_compressed_parquet

SCHEMAS = {
    "turn_counts": """intersection_id string, data_update_time timestamp, entrance_direction string,
        exit_direction string, vehicle_count bigint, received_at timestamp""",
    "intersections": "code string, intersection_id string, name string, corridor_id bigint",
    "day_types": "local_date date, day_type string",
    "count_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    "corridors": """corridor_id bigint, name string, begin_time string, end_time string,
        interval_length string, total_count string""",
    "candidate_routes": """element_id bigint, corridor_id bigint, route_id string, edges string,
        probability double, stops array<struct<bus_stop string, lane string, duration_s double>>""",
    "observations": "corridor_id bigint, kind string, loc string, begin_s double, end_s double, measured double",
    "zone_definitions": """definition_id bigint, corridor_id bigint, zone_id string, edges string,
        sources array<string>, sinks array<string>""",
    "input_trips": "trip_id bigint, corridor_id bigint, traveller string, depart_s double, edges string",
    "signal_programs": """logic_id bigint, code string, controller string, program_id string, offset_s double,
        params array<struct<name string, setting string>>,
        phases array<struct<duration_s double, state string, min_dur double, max_dur double,
                            vehext double, yellow double, red double, name string>>""",
    "signal_schedules": """schedule_id string, code string, ref_time_s bigint, period_s bigint,
        start_program string, switches array<struct<time_s bigint, program_id string>>""",
    "study_files": "file_id bigint, study_id bigint, file_role string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    schema = SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    return (
        read_compressed_parquet(spark, schema, path)
        if name == "turn_counts"
        else spark.read.schema(schema).parquet(path)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
