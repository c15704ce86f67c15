"""Deal records into shards of near equal bytes, by splitters drawn from a sample. Built-in functions only.

A record's key is a hash of its group followed by a hash of its id. Quantiles of a size-weighted sample cut the
keys into many more ranges than there are shards, and consecutive ranges fill a shard. The ranges are then
measured exactly, and any that is too large, or keeps a shard from ending where it should, is cut again.
"""

import bisect
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from lesionlake.functions.expressions import named_columns, uniform
from lesionlake.llm.frames import long_array, unused_name, with_sql_columns
from lesionlake.plans.scratch import checkpoint

TEXT_BYTES = "bigint(coalesce(octet_length(text), 0) + 1)"
SAMPLES_PER_RANGE = 32
OVERSIZED_RANGE_SPLITS = 16
_ID_BITS = 23


def _key(group: str, identity: str) -> str:
    group_hash = f"shiftrightunsigned(xxhash64({group}), {_ID_BITS + 1})"
    return f"shiftleft({group_hash}, {_ID_BITS}) | shiftrightunsigned(xxhash64({identity}), {64 - _ID_BITS})"


def _range_index(key: str, splitters: list[int]) -> str:
    """A binary search for how many splitters are at or below the key."""
    steps = long_array(
        1 << power for power in reversed(range(len(splitters).bit_length()))
    )
    passed = f"get({long_array(splitters)}, int(below + step - 1)) <= {key}"
    return f"int(aggregate({steps}, 0L, (below, step) -> IF({passed}, below + step, below)))"


def _collect_range_stats(keys: DataFrame, splitters: list[int]) -> list[Row]:
    totals = named_columns(
        n_bytes="sum(size)", n_rows="count(*)", lowest="min(key)", highest="max(key)"
    )
    return sorted(
        keys.groupBy(*named_columns(number=_range_index("key", splitters)))
        .agg(*totals)
        .collect()
    )


def _find_oversized_ranges(
    ranges: list[Row], n_shards: int, ranges_per_shard: int, tolerance: float
) -> dict[Row, int]:
    """The ranges to cut, and into how many pieces. A single key cannot be cut."""
    shard_bytes = sum(each.n_bytes for each in ranges) / n_shards
    slack = tolerance * shard_bytes / 2
    pieces = {}
    for each, end in zip(ranges, accumulate(each.n_bytes for each in ranges)):
        start = end - each.n_bytes
        holds_shard_end = (
            (start + slack) // shard_bytes + 1
        ) * shard_bytes < end - slack
        fullness = round(each.n_bytes / shard_bytes * ranges_per_shard)
        if each.lowest < each.highest and (holds_shard_end or fullness > 2):
            pieces[each] = max(fullness, OVERSIZED_RANGE_SPLITS)
    return pieces


def _sample_keys(
    keys: DataFrame, splitters: list[int], pieces: dict[Row, int]
) -> dict[int, list[Row]]:
    """Keys drawn in proportion to size, about ``SAMPLES_PER_RANGE`` per piece, with the bytes they stand for."""
    spacing = [0] * (len(splitters) + 1)
    for each, n_pieces in pieces.items():
        spacing[each.number] = -(-each.n_bytes // (n_pieces * SAMPLES_PER_RANGE))
    drawn = (
        keys.selectExpr(
            "*", f"explode(array({_range_index('key', splitters)})) AS number"
        )
        .selectExpr("*", f"{long_array(spacing)}[number] AS spacing")
        .filter(
            f"spacing > 0 AND {uniform(0, 1, 'key', str(len(splitters)))} * spacing < size"
        )
        .groupBy("number", "key")
        .agg(*named_columns(weight="sum(greatest(size, spacing))"))
    )
    samples = defaultdict(list)
    for row in sorted(drawn.collect()):
        samples[row.number].append(row)
    return samples


def _quantile_splitters(whole: Row, sample: list[Row], n_pieces: int) -> set[int]:
    """Splitters fall between groups while the range has several. A heavy group gets a range of its own."""
    unit = 1 if whole.lowest >> _ID_BITS == whole.highest >> _ID_BITS else 1 << _ID_BITS
    running = list(accumulate(row.weight for row in sample))
    targets = (
        [running[-1] * piece / n_pieces for piece in range(1, n_pieces)]
        if sample
        else []
    )
    hits = Counter(
        sample[bisect.bisect(running, target)].key // unit * unit for target in targets
    )
    proposed = {*hits, *(start + unit for start, count in hits.items() if count > 1)}
    return {key for key in proposed if whole.lowest < key <= whole.highest} or {
        whole.highest // unit * unit
    }


def _assign_ranges_to_shards(
    ranges: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Each range's shard, the one that holds its middle, and its first slot there."""
    total = sum(each.n_bytes for each in ranges)
    shards = [0] * n_ranges
    first_slots = [0] * n_ranges
    filled = Counter()
    for each, end in zip(ranges, accumulate(each.n_bytes for each in ranges)):
        shard = (2 * end - each.n_bytes) * n_shards // (2 * total)
        shards[each.number], first_slots[each.number] = shard, filled[shard]
        filled[shard] += each.n_rows
    return shards, first_slots


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: str = TEXT_BYTES,
    group: str = "text",
    identity: str = "doc_id",
    tolerance: float = 0.01,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add each record's ``shard``, from 0, and its ``slot`` there, from 0 without gaps. Takes one shuffle.

    ``size``, ``group`` and ``identity`` are SQL expressions. A shard's bytes differ from the mean by at most
    ``tolerance`` of it or by the largest record, whichever is more. A group stays together unless that balance
    needs it split. What the application holds depends on the number of shards, not of records.

    A null or non-positive size counts as 1, and null groups or ids are values like any other. Repeated rows count
    as one larger record and take neighbouring slots. With few records, or none, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = checkpoint(
        records.select(
            *named_columns(
                key=_key(group, identity), size=f"greatest(bigint({size}), 1)"
            )
        )
    )
    splitters: list[int] = []
    ranges = _collect_range_stats(keys, splitters)
    while pieces := _find_oversized_ranges(
        ranges, n_shards, ranges_per_shard, tolerance
    ):
        samples = _sample_keys(keys, splitters, pieces)
        added = [
            _quantile_splitters(each, samples[each.number], n_pieces)
            for each, n_pieces in pieces.items()
        ]
        splitters = sorted(set(splitters).union(*added))
        ranges = _collect_range_stats(keys, splitters)

    shards, first_slots = _assign_ranges_to_shards(ranges, len(splitters) + 1, n_shards)
    key = unused_name(records, "_key")
    number = unused_name(records, "_range")
    keyed = with_sql_columns(records, **{key: _key(group, identity)})
    within = f"row_number() OVER (PARTITION BY {number} ORDER BY {key}, {identity}) - 1"
    return with_sql_columns(
        with_sql_columns(keyed, **{number: _range_index(key, splitters)}),
        shard=f"int({long_array(shards)}[{number}])",
        slot=f"{long_array(first_slots)}[{number}] + {within}",
    ).drop(key, number)


def write_shards(assigned: DataFrame, location: str) -> None:
    """Write a new Parquet table with a folder per shard, whose files hold consecutive slots in name order."""
    ranged = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ranged.write.partitionBy("shard").parquet(location)
