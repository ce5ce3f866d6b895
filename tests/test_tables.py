import duckdb
import pytest
from pyspark.sql import functions as F

from bootlace.functions.ranking import with_global_position
from bootlace.plans import claims, schema, sim, skew
from bootlace.sources.tables import table_path


def _distinct(odd_dir, table, key):
    return duckdb.sql(f"select count(distinct {key}) from '{table_path(odd_dir, table)}'").fetchall()[0][0]


@pytest.mark.parametrize(
    "fn, table, key",
    [
        (claims.claims_quarantine, "policy_claims", "row_id"),
        (sim.sim_quarantine, "simdata", "sim_id"),
    ],
)
def test_quarantine_and_clean_partition_the_keys(spark, odd_dir, scratch, fn, table, key):
    q = fn(spark, odd_dir, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    qk = {r[0] for r in q.select(key).collect()}
    ck = {r[0] for r in clean.select(key).collect()}
    assert q.count() == len(qk) and clean.count() == len(ck)
    assert not qk & ck
    assert len(qk | ck) == _distinct(odd_dir, table, key)


def test_dedup_profile_and_conflicts_on_odd_rows(spark, odd_dir):
    n = _distinct(odd_dir, "policy_claims", "row_id")
    assert claims.claims_dedup(spark, odd_dir).count() == n
    prof = claims.cluster_size_profile(spark, odd_dir).collect()
    assert sum(r.share for r in prof) == pytest.approx(1.0)
    assert sorted(r.size_rank for r in prof) == list(range(1, len(prof) + 1))
    by_rank = sorted(prof, key=lambda r: r.size_rank)
    assert all((a.n_rows, -a.policyid) >= (b.n_rows, -b.policyid) for a, b in zip(by_rank, by_rank[1:]))
    for r in claims.policy_age_conflicts(spark, odd_dir).collect():
        assert r.n_ages >= 2 and r.min_age <= r.modal_age <= r.max_age and r.n_off >= 1


def test_preview_is_first_keys(spark, odd_dir):
    got = [r.row_id for r in claims.claims_preview(spark, odd_dir).collect()]
    ref = [r[0] for r in duckdb.sql(f"select distinct row_id from '{table_path(odd_dir, 'policy_claims')}' order by 1 limit 20").fetchall()]
    assert got == ref


def test_table_schema_lists_stored_types(spark, small_dir):
    rows = schema.table_columns(spark, small_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.table_name, []).append(r)
    assert {t: len(v) for t, v in per.items()} == {"policy_claims": 7, "skewdata": 2, "simdata": 14, "bike_days": 17, "digits": 3}
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("digits", "features")] == "array<double>"
    assert types[("policy_claims", "recorded_at")] == "timestamp"
    assert types[("bike_days", "dteday")] == "date"


def test_design_check_flags_constant_and_multiple(spark, small_dir):
    out = {r.predictor: r for r in sim.predictor_design_check(spark, small_dir).collect()}
    assert out["x8"].is_constant and out["x3"].multiple_of == "x1"
    assert out["x1"].multiple_of is None and not out["x1"].is_constant
    names = sim.DESIGN_CANDIDATES
    present = " and ".join(f"{c} is not null" for c in names)
    counts = ", ".join(f"count(distinct {c})" for c in names)
    want = duckdb.sql(f"select {counts} from '{table_path(small_dir, 'simdata')}' where {present}").fetchall()[0]
    assert tuple(out[c].n_distinct for c in names) == want


def test_skew_summary_and_percentiles_against_duckdb(spark, odd_dir):
    s = skew.skew_summary(spark, odd_dir).first()
    path = table_path(odd_dir, "skewdata")
    ref = duckdb.sql(
        f"select count(*), avg(v), stddev_samp(v), quantile_cont(v, 0.5) from "
        f"(select distinct row_id, \"values\" as v from '{path}' where \"values\" is not null and not isnan(\"values\"))"
    ).fetchall()[0]
    assert s.n_rows == ref[0] and s.mean == pytest.approx(ref[1]) and s.sd == pytest.approx(ref[2])
    med = {r.p: r.value for r in skew.skew_percentiles(spark, odd_dir).collect()}[0.5]
    assert med == pytest.approx(ref[3])


def test_ranks_survive_merged_partitions(spark):
    df = spark.range(1000).selectExpr("id % 37 AS v", "id")
    ranked = with_global_position(df, [F.col("v"), F.col("id")]).coalesce(1).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, 1001))
    assert [(r.v, r.id) for r in ranked] == sorted((r.v, r.id) for r in ranked)


def test_claims_by_keys(spark, small_dir):
    direct = claims.policy_subsample(spark, small_dir).select("row_id")
    joined = claims.claims_by_keys(spark, small_dir)
    for form in ("using", "expression"):
        own = joined.where(F.col("form") == form)
        assert own.count() == direct.count() and own.select("row_id").exceptAll(direct).count() == 0
    assert joined.where("form = 'expression' AND sampled_policyid <> policyid").count() == 0
    keys = claims.distinct_policies(spark, small_dir).limit(2)
    assert claims.claims_by_keys(spark, small_dir, keys).select("policyid").distinct().count() == 2
