"""Shards through a fixed number of virtual slots.

A record's slot depends on its id alone. A small map, slot to shard, places the slots; it is
kept in numbered versions. When shards fill unevenly or one is added, a new version moves a few
slots and every other record stays where it is.
"""

from __future__ import annotations

import heapq

import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantgraph.operators.ordering import number_rows
from variantgraph.session import checkpoint_root

SLOTS = 4096
SlotMap = dict[int, int]


def with_slots(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``virtual_slot``, 0 to ``slots`` - 1, by a hash of the id (of the text where the id is null)."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return docs.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def slot_totals(slotted: DataFrame, size_col: str, slots: int = SLOTS) -> list[tuple[int, int]]:
    """``(bytes, rows)`` of every slot. One row per slot comes to the Spark driver, however many records."""
    sums = slotted.groupBy("virtual_slot").agg(F.sum(size_col).alias("b"), F.count("*").alias("n")).collect()
    totals = {r["virtual_slot"]: (int(r["b"] or 0), r["n"]) for r in sums}
    return [totals.get(s, (0, 0)) for s in range(slots)]


def place_slots(sizes: list[int], shards: int) -> SlotMap:
    """A first map: largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        filled, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (filled + sizes[slot], shard))
    return placed


def rebalance(current: SlotMap, sizes: list[int], shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next map: slots move from the fullest shard to the emptiest until they are near equal.

    A slot moves only if that narrows the gap, so few do. The numbers of shards and slots may
    change: new shards start empty and are filled first; new slots and those of shards that are gone
    each go to the emptiest shard, the largest first.
    """
    if not current:
        return place_slots(sizes, shards)
    placed = {slot: shard for slot, shard in current.items() if slot < len(sizes) and shard < shards}
    slots_of: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    for slot, shard in placed.items():
        slots_of[shard].add(slot)
    filled = {shard: sum(sizes[s] for s in slots) for shard, slots in slots_of.items()}
    for slot in sorted(set(range(len(sizes))) - placed.keys(), key=lambda s: (-sizes[s], s)):
        shard = min(filled, key=lambda s: (filled[s], s))
        placed[slot] = shard
        slots_of[shard].add(slot)
        filled[shard] += sizes[slot]
    mean = sum(sizes) / shards
    while True:
        full = max(filled, key=lambda s: (filled[s], -s))
        empty = min(filled, key=lambda s: (filled[s], s))
        gap = filled[full] - filled[empty]
        fitting = [s for s in slots_of[full] if 0 < sizes[s] < gap]
        if gap <= tolerance * mean or not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(sizes[s] - gap / 2), s))
        slots_of[full].remove(slot)
        slots_of[empty].add(slot)
        filled[full] -= sizes[slot]
        filled[empty] += sizes[slot]
        placed[slot] = empty


def save_map(spark: SparkSession, placed: SlotMap, folder: str, version: int) -> None:
    """Write a version of the map; an existing version is never overwritten, nor one whose writing was cut short."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, SlotMap]:
    """A stored version of the map, by default the latest, with its number; 0 and no slots if none is stored."""
    try:
        stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    if version is None:
        version = stored.agg(F.max("version")).first()[0] or 0
    rows = stored.where(F.col("version") == version).collect()
    return int(version), {r["virtual_slot"]: r["shard"] for r in rows}


def next_map(spark: SparkSession, folder: str | None, sizes: list[int], shards: int) -> SlotMap:
    """The latest map in ``folder`` rebalanced for ``sizes``, stored as a new version if slots moved.

    Without a folder, all slots are placed anew and nothing is stored.
    """
    if folder is None:
        return place_slots(sizes, shards)
    version, current = load_map(spark, folder)
    placed = rebalance(current, sizes, shards)
    while placed != current:
        version += 1
        try:
            save_map(spark, placed, folder, version)
            break
        except AnalysisException as error:  # an earlier run was stopped while it wrote this version
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
    return placed


def map_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the maps of a job over ``data_dir`` are kept from run to run.

    They lie under the setting ``spark.variantgraph.slotMaps``, by default in the checkpoint folder.
    """
    root = spark.conf.get("spark.variantgraph.slotMaps", None) or f"{checkpoint_root(spark).rstrip('/')}/variantgraph/slot-maps"
    return f"{root.rstrip('/')}/{name}-{xxhash.xxh64_hexdigest(data_dir.rstrip('/'))}"


def with_shards(slotted: DataFrame, placed: SlotMap) -> DataFrame:
    """Add ``shard`` by the map, which has one row per slot and is sent to every task."""
    spark = slotted.sparkSession
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    return slotted.join(F.broadcast(rows), "virtual_slot")


def record_size(text_col: str = "text", overhead: int = 8):
    """Bytes of a record: its text in UTF-8 (none if null) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long")


def shard_documents(
    docs: DataFrame, shards: int, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``; the shards' bytes are near equal.

    Every row gets a shard: null texts count 8 bytes, rows with equal ids share a slot. Columns that
    ``docs`` already has under these two names are replaced. With a ``folder`` of maps, documents of
    earlier runs stay in their shards but for the few slots that move (``next_map``).
    """
    slotted = with_slots(docs.drop("shard"), slots, id_col, text_col)
    sizes = [b for b, _ in slot_totals(slotted.withColumn("_size", record_size(text_col)), "_size", slots)]
    return with_shards(slotted, next_map(docs.sparkSession, folder, sizes, shards))


def shard_positions(
    docs: DataFrame, shards: int, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """``(id_col, size, text_crc32, virtual_slot, shard, position)``: where each document lies.

    ``position`` counts from 0 without gaps inside a shard, in order of slot, id (null first) and text, so
    rows with equal ids each get a position. A null text counts 8 bytes; an empty table gives no rows.
    ``folder`` as in ``shard_documents``.
    """
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    slotted = with_slots(docs, slots, id_col, text_col).select(
        id_col, record_size(text_col).alias("size"), crc.alias("text_crc32"), "virtual_slot"
    )
    slotted = slotted.checkpoint()
    totals = slot_totals(slotted, "size", slots)
    placed = next_map(docs.sparkSession, folder, [b for b, _ in totals], shards)
    rows_of = [0] * shards
    for slot, (_, n) in enumerate(totals):
        rows_of[placed[slot]] += n
    starts = [sum(rows_of[:shard]) for shard in range(shards)]
    numbered = number_rows(with_shards(slotted, placed), ["shard", "virtual_slot", id_col, "text_crc32"], name="_pos")
    start = F.element_at(F.array(*map(F.lit, starts)), F.col("shard") + 1)
    return numbered.withColumn("position", (F.col("_pos") - 1 - start).cast("long")).drop("_pos")
