"""Library queries over the given tables match their reference SQL run in DuckDB."""

import pytest

from strata.plans import employment, reports, versions
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (reports.traffic_intensity_batch, reports.TRAFFIC_INTENSITY_SQL),
    (reports.road_classification_batch, reports.ROAD_CLASSIFICATION_SQL),
    (reports.traffic_row_count, reports.TRAFFIC_ROW_COUNT_SQL),
    (reports.traffic_by_year, reports.TRAFFIC_BY_YEAR_SQL),
    (employment.employment_column_rename, employment.EMPLOYMENT_COLUMN_RENAME_SQL),
    (employment.employment_save_table, employment.EMPLOYMENT_SAVE_TABLE_SQL),
    (employment.employment_create_table_as, employment.EMPLOYMENT_CREATE_TABLE_AS_SQL),
    (employment.employment_typed_insert, employment.EMPLOYMENT_TYPED_INSERT_SQL),
    (employment.employment_update_where, employment.EMPLOYMENT_UPDATE_WHERE_SQL),
    (employment.employment_delete_where, employment.EMPLOYMENT_DELETE_WHERE_SQL),
    (employment.partitioned_table_changes, employment.PARTITIONED_TABLE_CHANGES_SQL),
    (employment.employment_merge_upsert, employment.EMPLOYMENT_MERGE_UPSERT_SQL),
    (employment.merge_with_schema_evolution, employment.MERGE_WITH_SCHEMA_EVOLUTION_SQL),
    (employment.append_reject_extra_columns, employment.APPEND_REJECTED_SQL),
    (employment.append_missing_columns, employment.APPEND_MISSING_COLUMNS_SQL),
    (employment.append_reject_type_mismatch, employment.APPEND_REJECTED_SQL),
    (employment.append_merge_schema, employment.APPEND_MERGE_SCHEMA_SQL),
    (employment.overwrite_schema, employment.OVERWRITE_SCHEMA_SQL),
    (employment.parquet_write_modes, employment.PARQUET_WRITE_MODES_SQL),
    (versions.change_batch_quarantine, versions.CHANGE_BATCH_QUARANTINE_SQL),
    (versions.employment_change_replay, versions.EMPLOYMENT_CHANGE_REPLAY_SQL),
    (versions.version_changes, versions.VERSION_CHANGES_SQL),
    (versions.read_version, versions.READ_VERSION_SQL),
    (versions.read_timestamp, versions.READ_TIMESTAMP_SQL),
    (versions.restore_version, versions.RESTORE_VERSION_SQL),
    (versions.expire_history, versions.EXPIRE_HISTORY_SQL),
    (versions.compact_table, versions.COMPACT_TABLE_SQL),
    (versions.dml_scenario, versions.DML_SCENARIO_SQL),
    (versions.restore_scenario, versions.RESTORE_SCENARIO_SQL),
    (versions.retention_scenario, versions.RETENTION_SCENARIO_SQL),
    (versions.compaction_scenario, versions.COMPACTION_SCENARIO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql):
    folder = data_dir("sf0.001")
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_reference_sql_at_sf001(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(query(spark, folder), sql, folder)


def test_preview_rows_come_from_the_table(spark):
    folder = data_dir("sf0.001")
    preview = reports.traffic_preview_rows(spark, folder).collect()
    assert len(preview) == 5
    from strata.sources.files import load

    full = load(spark, folder, "traffic_counts")
    assert spark.createDataFrame(preview, full.schema).exceptAll(full).count() == 0


def test_history_laws(spark):
    folder = data_dir("sf0.001")
    hist = sorted(versions.table_history(spark, folder).collect(), key=lambda r: r.version)
    assert [r.version for r in hist] == list(range(13))
    assert hist[0].operation == "CREATE" and hist[0].rows_removed == 0
    for prev, cur in zip(hist, hist[1:]):
        assert cur.operation == "MERGE"
        assert cur.row_count == prev.row_count + cur.rows_added - cur.rows_removed


def test_retention_preview_lists_versions_before_the_kept_base(spark):
    rows = versions.retention_preview(spark, data_dir("sf0.001")).collect()
    assert sorted(r.version for r in rows) == list(range(11))


def test_periods_cover_the_rows_of_each_version(spark):
    table = versions.replayed_employment(spark, data_dir("sf0.001"))
    periods = table.periods().cache()
    for version in (0, 7, 12):
        columns = table.schema_of(version).names
        valid = periods.where(f"valid_from <= {version} AND coalesce(valid_to, {version}) >= {version}")
        found = valid.selectExpr("explode(sequence(1, int(copies)))", *columns).select(*columns)
        rows = table.read(version)
        assert found.exceptAll(rows).isEmpty() and rows.exceptAll(found).isEmpty()
