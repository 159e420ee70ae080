"""A stored table keeps its rows through repeated, late and interrupted batches."""

import os
from datetime import datetime

from linkrank.operators.events import present_links
from linkrank.sources.merged_table import LINK_SCHEMA, link_table


def _rows(spark, *rows):
    """Observations made up for the tests: (src, dst, event time as a day of March, event id, action)."""
    return spark.createDataFrame([(s, d, None, (datetime(2026, 3, day), n, a)) for s, d, day, n, a in rows], LINK_SCHEMA)


def _links(table, upto=None):
    return {(r.src, r.dst): r.links for r in present_links(table.read(upto)).collect()}


def test_batches_in_any_order_give_the_latest_state(spark, scratch):
    table = link_table(spark, scratch, merge_every=2)
    assert _links(table) == {}
    table.load(spark.createDataFrame([("a", "b", 3, None), ("a", "c", 1, None)], LINK_SCHEMA))
    table.load(spark.createDataFrame([("x", "y", 1, None)], LINK_SCHEMA))  # loaded already: no effect
    table.write(_rows(spark, ("a", "b", 5, 1, "drop"), ("d", "e", 5, 2, "add")), 0)
    assert _links(table) == {("a", "c"): 1, ("d", "e"): 1}
    table.write(_rows(spark, ("a", "b", 4, 9, "add"), ("d", "e", 5, 3, "drop")), 1)  # the first one comes late
    assert _links(table) == {("a", "c"): 1}
    table.write(_rows(spark, ("a", "b", 6, 4, "add")), 2)
    assert _links(table) == {("a", "b"): 3, ("a", "c"): 1}
    assert _links(table, 0) == {("a", "c"): 1, ("d", "e"): 1}


def test_a_stop_while_merging_loses_and_repeats_nothing(spark, scratch):
    table = link_table(spark, scratch, merge_every=2)
    for n in range(3):
        table.write(_rows(spark, ("a", f"p{n}", 1, n, "add")), n)
    whole = _links(table)
    # made up: the unfinished output of a merge that was stopped
    half = os.path.join(scratch, "merged", "upto=2")
    _rows(spark, ("a", "p0", 1, 0, "add")).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    restarted = link_table(spark, scratch, merge_every=2)
    assert _links(restarted) == whole == {("a", f"p{n}"): 1 for n in range(3)}
    restarted.write(_rows(spark, ("a", "p2", 1, 2, "add")), 2)  # the last batch runs again
    restarted.merge(2)
    assert _links(restarted) == whole


def test_covered_changes_are_removed_after_two_merges(spark, scratch):
    table = link_table(spark, scratch, merge_every=2)
    for n in range(8):
        table.write(_rows(spark, ("a", f"p{n}", 1, n, "add")), n)
    assert sorted(os.listdir(os.path.join(scratch, "merged"))) == ["upto=5", "upto=7"]
    assert sorted(os.listdir(os.path.join(scratch, "changes"))) == ["batch=6", "batch=7"]
    assert len(_links(table)) == 8 and len(_links(table, 6)) == 7
