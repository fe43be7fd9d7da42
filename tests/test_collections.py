"""Per-collection statistics on small tables written here."""

import datetime
import os

from trinet.plans.graph_metrics import triangles_by_collection


def test_graph_in_two_collections_counts_in_each(spark, scratch_dir):
    # Made-up file manifest: g1 is split over a web file and a social file,
    # g2 is one edge, g3 has a file without lines.
    t = datetime.datetime(2026, 11, 1)
    files = [
        ("/g/web/f1.txt", "g1", "web", 0, t),
        ("/g/social/f2.txt", "g1", "social", 1, t),
        ("/g/web/f3.txt", "g2", "web", None, t),
        ("/g/roads/f4.txt", "g3", "roads", None, t),
    ]
    lines = [
        ("/g/web/f1.txt", 1, "a,b"),
        ("/g/web/f1.txt", 2, "b,c"),
        ("/g/social/f2.txt", 1, "c,a"),
        ("/g/social/f2.txt", 2, "c,d"),
        ("/g/web/f3.txt", 1, "x,y"),
    ]
    spark.createDataFrame(
        files, "source_path STRING, graph_id STRING, collection STRING, shard INT, registered_at TIMESTAMP"
    ).write.parquet(os.path.join(scratch_dir, "graph_files.parquet"))
    spark.createDataFrame(lines, "source_path STRING, line_no BIGINT, value STRING").write.parquet(
        os.path.join(scratch_dir, "edge_lines.parquet")
    )
    got = {r.collection: tuple(r)[1:] for r in triangles_by_collection(spark, scratch_dir).collect()}
    # g1: edges ab, bc, ca, cd; one triangle; triples 1 + 1 + 3 + 0 at a, b, c, d.
    assert got == {
        "web": (2, 5, 1, 5, 0.6),
        "social": (1, 4, 1, 5, 0.6),
        "roads": (1, 0, 0, 0, None),
    }
