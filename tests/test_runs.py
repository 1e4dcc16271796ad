from pyspark.sql import functions as F

from kestrel.plans import runs
from kestrel.sources.parsers import parse_vectors
from kestrel.sources.tables import read_table, table_path


def test_run_kmeans_quarantines_bad_lines(spark, data_root, tmp_dir):
    d = data_root + "/sf0.001"
    q = tmp_dir + "/quarantine"
    res = runs.run_kmeans(spark, table_path(d, "point_lines"), 3, 0.001, 100, q)
    p = parse_vectors(read_table(spark, d, "point_lines"))
    assert sum(res.counts) == p.valid.count()
    rej = spark.read.parquet(q)
    assert rej.columns == ["line_id", "value"] and rej.count() == p.rejected.count()
    runs.run_parse_vectors(spark, table_path(d, "point_lines"), q)
    assert spark.read.parquet(q).count() == p.rejected.count()


def test_run_als_saves_factor_tables(spark, data_root, tmp_dir):
    d = data_root + "/sf0.001"
    res = runs.run_als(spark, table_path(d, "ratings"), rank=3, iterations=2, state_dir=tmp_dir + "/s", output_dir=tmp_dir + "/out")
    items = spark.read.parquet(tmp_dir + "/out/items")
    users = spark.read.parquet(tmp_dir + "/out/users")
    assert items.count() == res.items.count() > 0 and users.count() > 0
    assert [r for r, _ in res.rmse] == [1, 2]
    again = runs.run_als(spark, table_path(d, "ratings"), rank=3, iterations=3, state_dir=tmp_dir + "/s")
    assert [r for r, _ in again.rmse] == [1, 2, 3]
    assert again.rmse[:2] == res.rmse


def test_run_transitive_closure_drops_null_ends(spark, tmp_dir):
    df = spark.createDataFrame([(1, 2, "c"), (2, None, "c"), (2, 3, "t"), (2, 3, "c")], "module_id BIGINT, depends_on BIGINT, scope STRING")
    df.write.parquet(tmp_dir + "/deps")
    got = {tuple(r) for r in runs.run_transitive_closure(spark, tmp_dir + "/deps").collect()}
    assert got == {(1, 2), (2, 3), (1, 3)}
