"""The stored-table folder: atomic replacement and raw copies that read back unchanged."""

from oracle import normalise
from slicewise.plans import refresh
from slicewise.sources import RAW_TABLES, TableStore, read_raw


def test_replace_keeps_last_committed_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    # A write that failed before its commit marker leaves the last version in place.
    (tmp_path / "t" / ("000000000003-" + "0" * 32)).mkdir()
    assert store.read("t").count() == 5


def test_load_raw_tables_round_trip(spark, odd_dir, tmp_path):
    out = dict(tuple(r) for r in refresh.load_raw_tables(spark, odd_dir, str(tmp_path)).collect())
    again = dict(tuple(r) for r in refresh.load_raw_tables(spark, odd_dir, str(tmp_path)).collect())
    assert out == again
    store = TableStore(spark, str(tmp_path))
    for name in RAW_TABLES:
        source = read_raw(spark, odd_dir, name)
        stored = store.read(f"raw/{name}")
        assert out[name] == source.count()
        assert stored.schema == source.schema
        assert normalise(stored.collect()) == normalise(source.collect())


def test_ten_loads_leave_one_copy_until_a_feed_changes(spark, tmp_path):
    from seed import SEED, write_feeds

    feeds = write_feeds(str(tmp_path / "feeds"))
    for _ in range(10):
        counts = dict(tuple(r) for r in refresh.load_raw_tables(spark, feeds, str(tmp_path / "s")).collect())
    copies = tmp_path / "s" / "raw" / "customer_orders"
    assert len([p for p in copies.iterdir() if p.name[0].isdigit()]) == 1
    write_feeds(feeds, {"customer_orders": SEED["customer_orders"][:3]}, suffix="-0002")
    again = dict(tuple(r) for r in refresh.load_raw_tables(spark, feeds, str(tmp_path / "s")).collect())
    assert again == dict(counts, customer_orders=counts["customer_orders"] + 3)


def test_nightly_refresh_restart_gives_one_run(spark, tmp_path):
    from seed import write_feeds
    from slicewise.plans import Inputs
    from slicewise.sources import TableStore as Store

    feeds = write_feeds(str(tmp_path / "feeds"))
    root = str(tmp_path / "store")
    first = sorted(tuple(r) for r in refresh.nightly_refresh(spark, feeds, root).collect())
    store = Store(spark, root)
    table = Inputs(spark, feeds, store).rating_table
    ratings = normalise(table.read().collect())
    versions = store.current_version("lines"), store.current_version("raw/runner_orders")
    # A rerun after a stop part way (a version folder written but never committed) and a plain
    # rerun both leave the tables of one run; no rating is appended twice.
    (tmp_path / "store" / "lines" / ("000000000099-" + "f" * 32)).mkdir()
    second = sorted(tuple(r) for r in refresh.nightly_refresh(spark, feeds, root).collect())
    assert first == second
    assert normalise(table.read().collect()) == ratings
    assert versions == (store.current_version("lines"), store.current_version("raw/runner_orders"))
    assert store.read("delivery_report").count() == dict(first)["delivery_report"]


def test_stored_inputs_fall_back_to_the_feeds_when_the_store_is_empty(spark, small_dir, tmp_path):
    from slicewise.plans import Inputs, StoredInputs

    stored = StoredInputs(spark, small_dir, TableStore(spark, str(tmp_path / "empty")))
    raw = Inputs(spark, small_dir)
    assert normalise(stored.deliveries.collect()) == normalise(raw.deliveries.collect())
    assert stored.lines.count() == raw.lines.count()
    assert normalise(stored.ratings.collect()) == normalise(raw.ratings.collect())
