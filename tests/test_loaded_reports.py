"""Reports over the loaded warehouse, checked against direct computations from the landed rows."""

from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.staging import current_fact
from reviewhouse.sources.landing import LandingArea, read_reviews


def test_key_uniqueness_and_reconciliation(spark, small):
    report = {r.table_name: r for r in jobs.key_uniqueness_report(spark, small).collect()}
    assert set(report) == {"fct_review", "dim_customer", "dim_product", "dim_product_category", "dim_country",
                           "product_rating_day"}
    for r in report.values():
        assert r.duplicate_keys == 0 and r.row_count == r.distinct_keys
    reconciled = jobs.reconcile_mart_with_fact(spark, small)
    assert reconciled.count() > 0
    assert reconciled.where(~F.col("matches")).count() == 0


def test_quality_log_counts_per_batch(spark, small):
    reviews = read_reviews(spark, LandingArea.at(small).reviews)
    log = jobs.quality_log(spark, small).collect()
    assert len({r.id for r in log}) == len(log)
    assert len({(r.batch_id, r.check_id) for r in log}) == len(log)
    assert all(r.row_number > 0 for r in log)
    by_key = {(r.batch_id, r.check_id): r.row_number for r in log}
    checks = {r.check_id: r for r in spark.read.parquet(f"{small}/quality_checks.parquet").collect()}
    batches = sorted(r[0] for r in reviews.select("batch_id").distinct().collect())
    for b in batches[:3]:
        batch = reviews.where(F.col("batch_id") == b)
        upto = reviews.where(F.col("batch_id") <= b)
        fact = current_fact(upto)
        customers = upto.select("customer_id").where("customer_id IS NOT NULL").distinct()
        expected = {}
        for cid, c in checks.items():
            if c.check_type == 1:
                expected[cid] = batch.where(F.col(c.column_name).isNull()).count()
            elif c.check_type == 2 and c.column_name == "customer_id":
                expected[cid] = fact.join(customers, "customer_id", "left_anti").count()
            elif c.check_type == 3 and c.table_name == "dds.fct_review":
                expected[cid] = fact.count()
            elif c.check_type == 3 and c.table_name == "dm.product_rating_day":
                expected[cid] = product_rating_day(fact).count()
            elif c.check_type == 3 and c.table_name == "dds.dim_rating":
                expected[cid] = 5
        # Repeated declarations are logged once, under the smallest id.
        seen = set()
        for cid in sorted(expected):
            c = checks[cid]
            key = (c.check_type, c.table_name, c.column_name, c.ref_table, c.ref_column)
            if key in seen:
                assert (b, cid) not in by_key
                continue
            seen.add(key)
            assert by_key.get((b, cid), 0) == expected[cid], (b, cid)
