"""Streaming jobs end where the batch jobs end, across a stop and restart."""

import datetime as dt
import json

from salesflow.operators import catalog, cleaning, reports
from salesflow.streaming import catalog as catalog_stream
from salesflow.streaming import sales as sales_stream

# Made-up transactions: a duplicate arriving in a later delivery, a late record and a bad line.
BASE = "T{i},{date},C{c},P1,Lamp,{cat},2,19.99,0.1,UPI,Austin,Texas,Shipped,4.5"
DELIVERIES = [
    [BASE.format(i=1, date="2024-01-05", c=1, cat="Home"), BASE.format(i=2, date="2024-01-06", c=2, cat="Office")],
    [BASE.format(i=1, date="2024-01-05", c=1, cat="Home"), "bad,line", BASE.format(i=3, date="2023-03-01", c=1, cat="Home")],
    [BASE.format(i=4, date="2024-02-01", c=3, cat="Garden")],
]


def land(spark, folder, index):
    t = dt.datetime(2024, 3, 1 + index)
    rows = [("f%d.csv" % index, n + 1, line, t) for n, line in enumerate(DELIVERIES[index])]
    df = spark.createDataFrame(rows, sales_stream.TXN_LINES_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_cleaned_stream_and_reports_match_batch(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/cleaned"
    landed = []
    for run in ([0, 1], [2]):  # two deliveries, a stop, then the last one
        landed += [land(spark, landing, i) for i in run]
        lines = sales_stream.read_line_stream(spark, landing, files_per_batch=1)
        sales_stream.start_clean_sales(lines, table, f"{scratch_dir}/ck/clean").awaitTermination()
        with open(f"{scratch_dir}/ck/clean/offsets/0") as settings:  # all records seen so far stay on disk
            assert "RocksDBStateStoreProvider" in settings.read()
        assert spark.conf.get(sales_stream.PROVIDER, None) is None
        cleaned = sales_stream.read_table_stream(spark, table, sales_stream.CLEANED_SCHEMA)
        sales_stream.start_revenue_by_category(cleaned, f"{scratch_dir}/cat", f"{scratch_dir}/ck/cat").awaitTermination()
        for q in sales_stream.start_summary(cleaned, f"{scratch_dir}/sum", f"{scratch_dir}/ck/sum"):
            q.awaitTermination()
    batch = cleaning.clean_sales(landed[0].unionByName(landed[1]).unionByName(landed[2]))
    streamed = sales_stream.read_cleaned_table(spark, table)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    by_cat = sales_stream.read_report(spark, f"{scratch_dir}/cat", "category string, total_revenue double")
    assert sorted(map(tuple, by_cat.collect())) == sorted(map(tuple, reports.revenue_by_category(batch).collect()))
    summary = sales_stream.read_summary(spark, f"{scratch_dir}/sum").collect()
    assert summary == reports.summary_statistics(batch).collect()


def test_cleaning_remembers_short_keys(spark, scratch_dir):
    land(spark, f"{scratch_dir}/lines", 0)
    lines = sales_stream.read_line_stream(spark, f"{scratch_dir}/lines")
    sales_stream.start_clean_sales(lines, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    keys = spark.read.format("statestore").load(f"{scratch_dir}/ck").select("key.*")
    assert {c for c, kind in keys.dtypes if kind == "string"} == set()  # the texts are kept as one digest
    assert [len(r["_texts"]) for r in keys.collect()] == [32, 32]


def test_records_that_differ_in_one_field_all_stay(spark, scratch_dir):
    # Made-up sales: the first one twice, then with one field changed at a time.
    first = BASE.format(i=1, date="2024-01-05", c=1, cat="Home").split(",")
    other = ["T2", "2024-01-06", "C2", "P2", "Lam", "Homes", "3", "19.98", "0.2", "Cash", "Aust", "Texa", "Ship", "4.4"]
    lines = [first, first] + [first[:i] + [x] + first[i + 1:] for i, x in enumerate(other)] + [first[:13] + [""]]
    rows = [("f.csv", n, ",".join(line), dt.datetime(2024, 3, 1)) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, sales_stream.TXN_LINES_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    stream = sales_stream.read_line_stream(spark, f"{scratch_dir}/lines")
    sales_stream.start_clean_sales(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    assert sales_stream.read_cleaned_table(spark, f"{scratch_dir}/out").distinct().count() == 16
    assert sales_stream.read_cleaned_table(spark, f"{scratch_dir}/out").count() == 16


def partitions_of_state(spark, scratch_dir, start):
    """The partitions of each state that `start` keeps, in a session that shuffles to 200."""
    cleaned = cleaning.clean_sales(land(spark, f"{scratch_dir}/lines", 0))
    cleaned.coalesce(1).write.parquet(f"{scratch_dir}/table")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        started = start(sales_stream.read_table_stream(spark, f"{scratch_dir}/table", sales_stream.CLEANED_SCHEMA), f"{scratch_dir}/out", f"{scratch_dir}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    queries = started if isinstance(started, list) else [started]
    for q in queries:
        q.awaitTermination()
    return [state.numShufflePartitions for q in queries for state in q.recentProgress[0].stateOperators]


def test_monthly_revenue_keeps_few_partitions_of_state(spark, scratch_dir):
    assert partitions_of_state(spark, scratch_dir, sales_stream.start_monthly_revenue) == [24]


def test_revenue_by_category_keeps_few_partitions_of_state(spark, scratch_dir):
    assert partitions_of_state(spark, scratch_dir, sales_stream.start_revenue_by_category) == [24]


def test_summary_keeps_few_partitions_of_state(spark, scratch_dir):
    assert partitions_of_state(spark, scratch_dir, sales_stream.start_summary) == [24, 24, 24]  # totals, products and customers


def test_many_small_files_take_one_batch(spark, scratch_dir):
    # Made-up lines, ten files of one line each.
    for i in range(10):
        spark.createDataFrame([("f.csv", i, "bad,line", dt.datetime(2024, 3, 1))], sales_stream.TXN_LINES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{scratch_dir}/landing")
    query = sales_stream.start_quarantine(sales_stream.read_line_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [10]


def test_catalog_upsert_in_any_arrival_order(spark, scratch_dir):
    def payload(pid, day, price):
        body = json.dumps({"products": [{"id": 1, "title": "Lamp", "category": "home-lighting", "price": price,
                                         "rating": 4.0}]})
        return (pid, dt.datetime(2024, 1, day), "u", body)

    arrivals = [[payload(3, 20, 12.0)], [payload(1, 5, 10.0), payload(3, 20, 12.0)], [payload(2, 10, 11.0)]]
    landing = f"{scratch_dir}/payloads"
    for batch in arrivals:
        spark.createDataFrame(batch, catalog_stream.PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        q = catalog_stream.start_catalog_upsert(catalog_stream.read_payload_stream(spark, landing, 1),
                                                f"{scratch_dir}/catalog", f"{scratch_dir}/ck/catalog")
        q.awaitTermination()
    got = sales_stream.read_report(spark, f"{scratch_dir}/catalog", catalog_stream.LATEST_SCHEMA).collect()
    everything = spark.createDataFrame([p for b in arrivals for p in b], catalog_stream.PAYLOAD_SCHEMA)
    want = catalog.latest_catalog_products(catalog.ingest_catalog(everything)).collect()
    assert got == want and got[0]["unit_price"] == 12.0 and got[0]["category"] == "Home-Lighting"
