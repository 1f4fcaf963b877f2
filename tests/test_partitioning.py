import os

from marketlake.plans import reads, stages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs = {
        "silver": lambda: stages.silver_candles(spark, root),
        "trade candles": lambda: reads.trades_to_candles(spark, root),
        "gaps": lambda: reads.detect_gaps(spark, root),
    }
    settings = [("8", "true"), ("3", "false"), ("17", "false")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = {}
    try:
        for partitions, adaptive in settings:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            for name, job in jobs.items():
                results.setdefault(name, []).append(_rows(job()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for name, runs in results.items():
        assert runs[0], name
        assert all(run == runs[0] for run in runs[1:]), name
