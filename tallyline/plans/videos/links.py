"""Graph analyses of the related-video links in each video's latest snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from tallyline.operators.components import connected_components
from tallyline.operators.joins import lookup_join
from tallyline.operators.pagerank import page_rank
from tallyline.plans.videos.latest import get_latest_videos
from tallyline.workspace import checkpoint


def related_video_rank(
    videos: DataFrame, n_iter: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each video's PageRank `score` and in-degree."""
    nodes, edges = _build_link_graph(videos)
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    return (
        page_rank(nodes, edges, n_iter, damping)
        .join(in_degrees, "node", "left")
        .select("video_id", "score", zeroifnull("count").alias("n_incoming"))
    )


def related_video_groups(videos: DataFrame) -> DataFrame:
    """Label each video with the minimum video id and the size of its connected component."""
    nodes, edges = _build_link_graph(videos)
    video_components = checkpoint(
        nodes.join(connected_components(edges), "node", "left").select(
            "video_id", coalesce("component", "node").alias("component")
        )
    )
    component_stats = video_components.groupBy("component").agg(
        F.min("video_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(video_components, component_stats, "component").drop("component")


def _build_link_graph(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (`node`, `video_id`) and distinct edges, without self-loops or unknown videos.

    The node id is the video's latest `line_id`: unique, and cheaper to shuffle than `video_id`.
    """
    latest = checkpoint(get_latest_videos(videos, "line_id", "related"))
    nodes = latest.selectExpr("line_id AS node", "video_id")
    links = latest.selectExpr(
        "line_id AS source", "explode(array_distinct(related)) AS video_id"
    )
    edges = lookup_join(links, nodes, "video_id").selectExpr("source", "node AS target")
    return nodes, checkpoint(edges.filter("source != target"))
