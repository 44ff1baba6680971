import pytest

from samplestream.plans import lines, lines_sql, rules

from oracle import assert_same, duck

CASES = [
    (lines.route_regions, lines_sql.ROUTE_REGIONS_SQL),
    (lines.message_keys, lines_sql.MESSAGE_KEYS_SQL),
    (lines.clean_numbers, lines_sql.CLEAN_NUMBERS_SQL),
    (lines.normalize_times, lines_sql.NORMALIZE_TIMES_SQL),
    (lines.grid_cells, lines_sql.GRID_CELLS_SQL),
    (lines.assign_region, lines_sql.ASSIGN_REGION_SQL),
    (lines.region_counts, lines_sql.REGION_COUNTS_SQL),
    (rules.attach_limits, lines_sql.ATTACH_LIMITS_SQL),
    (rules.classify_limits, lines_sql.CLASSIFY_LIMITS_SQL),
    (rules.classify_strict, lines_sql.CLASSIFY_STRICT_SQL),
    (rules.critical_alerts, lines_sql.CRITICAL_ALERTS_SQL),
    (rules.select_target, lines_sql.SELECT_TARGET_SQL),
    (rules.violations_from_raw, lines_sql.VIOLATIONS_FROM_RAW_SQL),
    (rules.stage_counts, lines_sql.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


GEO_CASES = [(lines.geolocate, lines_sql.GEOLOCATE_SQL), (rules.violation_events, lines_sql.VIOLATION_EVENTS_SQL),
             (lines.enrich_readings, lines_sql.ENRICH_READINGS_SQL)]


@pytest.mark.parametrize("job,sql", GEO_CASES, ids=[c[0].__name__ for c in GEO_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_position_jobs_match_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)
