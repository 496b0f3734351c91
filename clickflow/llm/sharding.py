"""Balanced shards by Karmarkar-Karp differencing.

Documents with equal texts form a group that no shard boundary may split. A
partial partition deals some groups into all shards. Differencing combines the
two partial partitions of the largest spread, the heaviest part of one with the
lightest of the other, until one is left.

Tasks difference their own groups first, so that each run of groups leaves one
partial partition with a small spread. Those of many runs are differenced in tasks
again, level by level, until one is left.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.grouping import join_groups
from clickflow.llm.numbering import number_within
from clickflow.session import materialize, small_side

SHARDS = 24
# Groups that are differenced together on average, and partial partitions at most.
RUN_GROUPS, RUN_PARTITIONS = 20_000, 2_000
RECORD_BYTES = 8


def difference(loads: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions until one is left.

    Each of ``loads`` has a load for every shard. Returns the final loads and, in
    row i, the shard to which each part of the i-th input goes.
    """
    k = len(loads[0])
    # Inputs of a partition, with the places of their parts: a tree of merges.
    heap, merged = [], []
    for i, load in enumerate(loads):
        order = np.argsort(load, kind="stable")
        heap.append((float(load[order[0]] - load[order[-1]]), i, load[order]))
        merged.append((None, None, order))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, two = heapq.heappop(heap)
        total = one + two[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        heapq.heappush(heap, (float(total[0] - total[-1]), len(merged), total))
        merged.append((a, b, order))
    final = heap[0][2]
    shard = np.zeros((len(loads), k), np.int64)
    places = {len(merged) - 1: np.arange(k)}  # shard of each sorted place
    for node in range(len(merged) - 1, -1, -1):
        a, b, order = merged[node]
        back = np.empty(k, np.int64)
        back[order] = places.pop(node)
        if a is None:
            shard[node] = back
        else:
            places[a], places[b] = back, back[::-1]
    return final, shard


def _difference_groups(shards: int):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["bytes", "text_crc32", "text_hash"], ignore_index=True)
        loads = np.zeros((len(groups), shards), np.int64)
        loads[:, 0] = groups["bytes"]
        _, shard = difference(list(loads))
        return groups.assign(part=shard[:, 0])
    return run


def _difference_runs(shards: int):
    """Difference the partial partitions ``run`` (part, bytes) of one ``next_run``."""
    def run(runs: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(runs["run"], return_inverse=True)
        loads = np.zeros((len(names), shards), np.int64)
        loads[at, runs["part"]] = runs["bytes"]
        _, shard = difference(list(loads))
        return pd.DataFrame({"run": np.repeat(names, shards), "part": np.tile(np.arange(shards), len(names)),
                             "next_run": runs["next_run"].iloc[0], "next_part": shard.ravel()})
    return run


def balance_shards(documents: DataFrame, shards: int = SHARDS, run_groups: int = RUN_GROUPS,
                   run_partitions: int = RUN_PARTITIONS) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together.

    Returns doc_id, size (UTF-8 bytes of the text and a record's 8), text_crc32,
    shard, and slot, the document's place in its shard. Null counts as an empty
    text. Repeated rows are placed once each. An empty table gives no rows.
    Other columns are not read. A group that outweighs a fair shard fills one alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    group = ["text_hash", "text_crc32"]
    groups = materialize(sized.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies")), "groups")
    runs = max(1, math.ceil(groups.count() / run_groups))
    placed = materialize(groups.withColumn("run", F.pmod(F.hash(*group), F.lit(runs))).groupBy("run").applyInPandas(
        _difference_groups(shards), "text_hash long, text_crc32 long, bytes long, copies long, run int, part int"), "parts")
    while runs > 1:
        loads = placed.groupBy("run", "part").agg(F.sum("bytes").alias("bytes")).withColumn(
            "next_run", F.floor(F.col("run") / run_partitions).cast("int"))
        met = materialize(loads.groupBy("next_run").applyInPandas(
            _difference_runs(shards), "run int, part int, next_run int, next_part int"), "runs")
        placed = materialize(placed.join(small_side(met), ["run", "part"]).select(
            *group, "bytes", "copies", F.col("next_run").alias("run"), F.col("next_part").alias("part")), "parts")
        runs = math.ceil(runs / run_partitions)
    dealt = materialize(join_groups(sized, placed.select(*group, "copies", F.col("part").alias("shard")), group, "copies"), "shards")
    return number_within(dealt, "shard", [F.col("doc_id"), F.col("text_hash")], "slot").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table in 24 shards of nearly equal bytes."""
    placed = balance_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
