import pytest
from pyspark.sql import functions as F

from tillstar.operators.dimensions import first_rows
from tillstar.plans import warehouse as wh
from tillstar.schemas import DIMENSIONS
from tillstar.session import checkpoint_root, list_folders, new_workspace
from tillstar.sources.tables import retail_sources
from tests.conftest import assert_matches_sql, sf_dir


def test_transaction_etl_matches_sql(spark, sf01):
    assert_matches_sql(wh.transaction_etl_query(spark, sf01), wh.TRANSACTION_ETL_SQL, sf01)


def test_dimensions_match_sql_on_odd_rows(spark, odd):
    target = wh.load_once(spark, odd)
    for spec, sql in [(wh.DIM_COMPANIES, wh.DIM_COMPANIES_SQL), (wh.DIM_SHOPS, wh.DIM_SHOPS_SQL),
                      (wh.DIM_CUSTOMERS, wh.DIM_CUSTOMERS_SQL), (wh.DIM_COUPONS, wh.DIM_COUPONS_SQL),
                      (wh.DIM_DATES, wh.DIM_DATES_SQL)]:
        dim = wh.read_table_current(spark, target, spec.table)
        assert_matches_sql(dim.select("id", *spec.keys, *spec.attrs, *spec.company_attrs), sql, odd)


def test_two_batches_give_one_load_ids(spark, sf01):
    assert_matches_sql(wh.warehouse_batch_load_query(spark, sf01), wh.WAREHOUSE_BATCH_LOAD_SQL, sf01)


def test_dimension_touch_times(spark, odd):
    assert_matches_sql(wh.dimension_touch_query(spark, odd), wh.DIMENSION_TOUCH_SQL, odd)


def test_star_report_and_reconciliation(spark, sf01):
    assert_matches_sql(wh.star_revenue_by_industry_age_query(spark, sf01), wh.STAR_REVENUE_BY_INDUSTRY_AGE_SQL, sf01)
    assert_matches_sql(wh.staging_fact_reconciliation_query(spark, sf01), wh.STAGING_FACT_RECONCILIATION_SQL, sf01)


def test_replay_and_ten_batches_change_nothing(spark, odd):
    assert_matches_sql(wh.warehouse_replay_query(spark, odd), wh.WAREHOUSE_REPLAY_SQL, odd)
    assert_matches_sql(wh.warehouse_multi_batch_query(spark, odd), wh.WAREHOUSE_MULTI_BATCH_SQL, odd)


def test_rerunning_an_etl_batch_adds_nothing(spark, odd):
    from tillstar.sources.tables import retail_sources
    from tillstar.session import new_workspace
    target = new_workspace(spark, "rerun")
    src = retail_sources(spark, odd)
    wh.run_transaction_etl(src, target, 1, wh.ETL_LOAD_TIME)
    wh.run_transaction_etl(src, target, 1, wh.ETL_LOAD_TIME)
    wh.run_transaction_etl(src, target, 2, wh.SECOND_LOAD_TIME)
    fact = wh.read_table_current(spark, target, wh.FACT_TABLE).drop("created_at")
    assert_matches_sql(fact, wh.TRANSACTION_ETL_SQL, odd)


def test_a_clean_load_breaks_no_key_or_reference(spark, odd):
    from tillstar.plans.checks import warehouse_violation_counts
    target = wh.load_once(spark, odd)
    tables = {spec.table: wh.current_dimension(spark, target, spec) for spec in wh.DIMENSIONS}
    tables["fact"] = wh.read_table_current(spark, target, wh.FACT_TABLE)
    counts = warehouse_violation_counts(tables).collect()
    assert len(counts) == 13 and not any(r["violations"] for r in counts)


def test_key_maps_hold_keyed_rows_only_and_go_after_the_load(spark, odd, monkeypatch):
    from tillstar.session import path_exists
    sizes, folders = {}, []

    def noted(df, path):
        folders.append(path)
        out = materialize(df, path)
        sizes[df.columns[0]] = out.count()
        return out

    materialize = wh.materialize
    monkeypatch.setattr(wh, "materialize", noted)
    target = wh.load_once(spark, odd)
    customers = wh.current_dimension(spark, target, wh.DIM_CUSTOMERS)
    keyed = customers.dropna(subset=list(wh.DIM_CUSTOMERS.keys)).count()
    assert sizes["__customers_id"] == keyed < customers.count()
    assert len(folders) == len(wh.DIMENSIONS) and not any(path_exists(spark, f) for f in folders)


def test_compaction_keeps_results(spark, odd):
    from tillstar.sources.tables import retail_sources
    from tillstar.session import materialize, new_workspace
    work = new_workspace(spark, "compact")
    staged = materialize(wh.build_staging(retail_sources(spark, odd), workspace=work), f"{work}/staged")
    target = new_workspace(spark, "compacted")
    times = ["2023-02-01 00:00:00", "2023-02-02 00:00:00", "2023-02-03 00:00:00"]
    parts = wh.split_staging(staged, 3)
    for i, part in enumerate(parts[:2], start=1):
        wh.load_warehouse(wh.append_staging(part, target, i, times[i - 1]), target, i, times[i - 1])
    wh.compact_dimensions(spark, target)
    assert wh.latest_snapshot(spark, target, wh.DIM_COMPANIES.table) == 2
    wh.load_warehouse(wh.append_staging(parts[2], target, 3, times[2]), target, 3, times[2])
    assert_matches_sql(wh.read_table_current(spark, target, wh.FACT_TABLE).drop("created_at"),
                       wh.TRANSACTION_ETL_SQL, odd)
    plain = new_workspace(spark, "uncompacted")
    for i, part in enumerate(parts, start=1):
        wh.load_warehouse(wh.append_staging(part, plain, i, times[i - 1]), plain, i, times[i - 1])
    for spec in wh.DIMENSIONS:
        a = wh.current_dimension(spark, target, spec)
        b = wh.current_dimension(spark, plain, spec)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, spec.name


def test_load_refuses_broken_contracts_before_writing(spark, odd):
    import pytest
    from tillstar.operators.contracts import ContractViolation
    from tillstar.plans.checks import operational_tables
    from tillstar.session import new_workspace, path_exists
    from tillstar.sources.tables import retail_sources
    target = new_workspace(spark, "guarded")
    with pytest.raises(ContractViolation):
        wh.run_transaction_etl(retail_sources(spark, odd), target, 1, wh.ETL_LOAD_TIME,
                               contract_tables=operational_tables(spark, odd))
    assert not path_exists(spark, target)


def test_rerunning_an_earlier_batch_changes_nothing(spark):
    """Batch 1 (early purchases), batch 2 (all), batch 1 again with a new load time."""
    sources = retail_sources(spark, sf_dir("sf0.001"))
    early = dict(sources, purchases=sources["purchases"].where("id % 2 = 0"))
    target = new_workspace(spark, "rerun")
    tables = [wh.STAGING_TABLE, wh.FACT_TABLE, *[spec.table for spec in DIMENSIONS]]

    def state():
        return {t: sorted(map(str, wh.read_table_current(spark, target, t).collect())) for t in tables}

    wh.run_transaction_etl(early, target, 1, "2023-02-01 00:00:00")
    wh.run_transaction_etl(sources, target, 2, "2023-02-02 00:00:00")
    before = state()
    wh.run_transaction_etl(early, target, 1, "2023-03-01 00:00:00")
    assert state() == before


def test_a_finished_load_leaves_only_its_tables(spark, sf01):
    root = checkpoint_root(spark)
    before = set(list_folders(spark, root))
    target = wh.load_once(spark, sf01)
    assert set(list_folders(spark, root)) - before == {target.rsplit("/", 1)[1]}


def test_late_retry_after_another_load_keeps_keys_single(spark, monkeypatch):
    """Batch 1 stops before its facts, batch 2 loads, a snapshot is taken, then batch 1 is retried."""
    work, target = new_workspace(spark, "late"), new_workspace(spark, "late-warehouse")
    staged = wh.materialize(wh.build_staging(retail_sources(spark, sf_dir("sf0.001")), workspace=work), f"{work}/staged")
    first, second = wh.split_staging(staged, 2)
    write = wh._write_batch

    def stop_at_facts(rows, target, table, number):
        assert table != wh.FACT_TABLE, "stopped"
        return write(rows, target, table, number)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_write_batch", stop_at_facts)
        with pytest.raises(AssertionError, match="stopped"):
            wh.load_warehouse(first, target, 1, wh.ETL_LOAD_TIME)
    assert wh.read_table_current(spark, target, wh.DIM_COMPANIES.table) is None
    wh.load_warehouse(second, target, 2, wh.SECOND_LOAD_TIME)
    wh.compact_dimensions(spark, target)
    wh.load_warehouse(first, target, 1, wh.ETL_LOAD_TIME)
    for spec in DIMENSIONS:
        keyed = wh.current_dimension(spark, target, spec).dropna(subset=list(spec.keys)).select(*spec.keys)
        assert keyed.count() == keyed.distinct().count() > 0, spec.name
    uses = wh.dimension_usage(spark, target).groupBy("dimension").sum("facts").collect()
    assert [r[1] for r in uses] == [staged.count()] * len(DIMENSIONS)


def test_loads_without_rows_are_logged(spark):
    sources = retail_sources(spark, sf_dir("sf0.001"))
    target = new_workspace(spark, "no-rows")
    for batch, kept in ((1, "false"), (2, "true"), (3, "true")):
        wh.run_transaction_etl(dict(sources, purchases=sources["purchases"].where(kept)), target, batch, wh.ETL_LOAD_TIME)
    log = {r["batch_id"]: r for r in wh.load_log(spark, target).collect()}
    assert [log[b]["staged_rows"] > 0 for b in (1, 2, 3)] == [False, True, False]
    assert log[1]["first_id"] is None and log[1]["new_dates"] == 0 and log[2]["first_id"] == 1


def test_dimensions_are_made_without_reading_the_batch_for_each(spark, sf01, monkeypatch):
    reads, upsert = {}, wh.upsert_dimension

    def noted(batch, existing, spec, when, keyless=None):
        reads[spec.name] = [f for df in (batch, keyless) if df is not None for f in df.inputFiles() if wh.STAGING_TABLE in f]
        return upsert(batch, existing, spec, when, keyless)

    monkeypatch.setattr(wh, "upsert_dimension", noted)
    wh.load_once(spark, sf01)
    # Only members without a full profile get dimension rows of their own.
    assert {name for name, files in reads.items() if files} == {"customers"} and len(reads) == len(DIMENSIONS)


def test_first_rows_make_the_dimensions_of_the_whole_batch(spark, tmp_path):
    # Made-up staging rows: keys with NULLs in part or whole, attributes that differ within a key, an id that comes twice.
    values = [(5, "A", "x", "f", None), (3, "A", "y", "f", "20s"), (4, None, "x", None, None), (1, None, "x", "f", "20s"),
              (2, "B", None, "f", None), (2, "B", None, "f", None), (6, "", "z", "m", "30s")]
    rows = spark.createDataFrame(values, "id long, company_name string, industry_category string, customer_gender string, customer_age_group string")
    missing = [c for spec in DIMENSIONS for c in (*spec.keys, *spec.attrs) if c not in rows.columns]
    rows = rows.withColumns({c: F.lit("1") for c in missing})
    when = F.lit("2023-02-01").cast("timestamp_ntz")
    for name, batch in (("rows", rows), ("none", rows.where("false"))):
        firsts = first_rows(batch, DIMENSIONS, str(tmp_path / name))
        for spec in (wh.DIM_COMPANIES, wh.DIM_CUSTOMERS, wh.DIM_DATES):
            whole = wh.upsert_dimension(batch, None, spec, when)
            assert sorted(map(str, wh.upsert_dimension(firsts[spec.name], None, spec, when, batch).collect())) == sorted(map(str, whole.collect()))
