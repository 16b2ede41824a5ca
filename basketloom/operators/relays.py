"""Tree aggregation that sums values per id and routes results back, with a bounded number of senders per task.

Senders are the *blocks* at level 0 of the tree. Each higher level merges `FAN_IN` groups from the level below into
one group, whose ids are hash-partitioned across as many nodes as their volume requires. Each node forwards one sum
per id, so an id present in every block reaches its *solver*, on the top level, as at most `FAN_IN` partial sums.
Responses follow the same path back down. With up to `FAN_IN` blocks, messages go directly to the solvers.

A message row is created only for a sender and recipient that share ids. In addition, one global *total* needed by
all recipients may be sent as a row without ids. It is summed over the same levels and replicated at the last step.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from basketloom.folders import materialize
from basketloom.operators.arrays import as_lists, flat_values, list_lengths

FAN_IN = 128
VALUES_PER_NODE = 1 << 22
MAIL = "address int, sender int, ids array<bigint>, values array<double>"
EVERYONE = -1

_SPREADER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_STEP = 1 << 16


class Inbox:
    """Messages received by one node, sorted by sender so that sums do not depend on arrival order.

    The values make up most of the payload, so they are left unsorted and summed in small batches of rows.
    """

    def __init__(self, mail: pa.Table):
        mail, senders = mail.combine_chunks(), mail["sender"].to_numpy()
        self._order = np.argsort(senders, kind="stable")
        self._values = mail["values"]
        self._sizes = list_lengths(mail["ids"])[self._order]
        self.senders = np.repeat(senders[self._order], self._sizes)
        self.ids, self.places = np.unique_inverse(
            flat_values(mail["ids"].take(self._order))
        )
        self._totals = flat_values(self._values.take(self._order[self._sizes == 0]))

    def sums(self, width: int) -> np.ndarray:
        """Sum the rows of `width` values received for each id in `ids`."""
        sums = np.zeros(len(self.ids) * width)
        rows = self._order[self._sizes > 0]
        sizes = self._sizes[self._sizes > 0]
        starts = np.cumsum(sizes) - sizes
        split_points = np.flatnonzero(np.diff(starts * width // _VALUES_PER_STEP)) + 1
        for batch_rows, id_indices in zip(
            np.split(rows, split_points), np.split(self.places, starts[split_points])
        ):
            flat_indices = (id_indices[:, None] * width + np.arange(width)).ravel()
            np.add.at(sums, flat_indices, flat_values(self._values.take(batch_rows)))
        return sums.reshape(len(self.ids), width)

    def total(self) -> np.ndarray | None:
        """Sum the partial totals, or return None if none were received."""
        return (
            self._totals.reshape((self._sizes == 0).sum(), -1).sum(axis=0)
            if len(self._totals)
            else None
        )


def _build_messages(
    sender: int,
    recipients: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
    total_address: int,
    total: np.ndarray | None,
) -> pa.Table:
    order, (addresses, counts) = np.argsort(
        recipients, kind="stable"
    ), np.unique_counts(recipients)
    payload = values[order].ravel()
    lengths = counts * values.shape[1]
    if total is not None:
        addresses = np.append(addresses, total_address)
        counts = np.append(counts, 0)
        payload = np.append(payload, total)
        lengths = np.append(lengths, total.size)
    return pa.table(
        {
            "address": addresses.astype(np.int32),
            "sender": np.full(len(addresses), sender, np.int32),
            "ids": as_lists(ids[order], counts),
            "values": as_lists(payload, lengths),
        }
    )


@dataclass(frozen=True)
class Tree:
    """Aggregation tree topology. `ranges` holds the nodes per group at each level; addresses are ordered by group."""

    blocks: int
    fan_in: int
    ranges: tuple[int, ...]

    @classmethod
    def sized(
        cls, blocks: int, num_partials: int, distinct_ids: int, width: int
    ) -> "Tree":
        """Size a tree for blocks sending a total of `num_partials` rows of `width` values for about `distinct_ids` ids."""
        ranges = [1]
        num_groups = blocks
        ids_per_group = math.ceil(num_partials / blocks)
        while num_groups > 1 or len(ranges) == 1:
            input_rows = min(num_groups, FAN_IN) * ids_per_group
            ranges.append(1 + input_rows * width // VALUES_PER_NODE)
            num_groups = math.ceil(num_groups / FAN_IN)
            ids_per_group = min(input_rows, distinct_ids)
        return cls(blocks, FAN_IN, tuple(ranges))

    @property
    def top(self) -> int:
        """The top level of the tree, which holds the solvers."""
        return len(self.ranges) - 1

    def nodes(self, level: int) -> int:
        """Return the number of nodes at a level."""
        return math.ceil(self.blocks / self.fan_in**level) * self.ranges[level]

    def upward(
        self,
        level: int,
        node: int,
        ids: np.ndarray,
        values: np.ndarray,
        total: np.ndarray | None,
    ) -> pa.Table:
        """Build a node's messages to the level above, with one row of values per id."""
        nodes_per_group = self.ranges[level + 1]
        buckets = (
            (ids.view(np.uint64) * _SPREADER >> 32) * np.uint64(nodes_per_group) >> 32
        ).view(np.int64)
        parents = node // self.ranges[level] // self.fan_in * nodes_per_group + buckets
        return _build_messages(
            node,
            parents,
            ids,
            values,
            EVERYONE if level + 1 == self.top else node // self.fan_in,
            total,
        )

    def downward(
        self,
        level: int,
        node: int,
        asked: Inbox,
        values: np.ndarray,
        total: np.ndarray | None,
    ) -> pa.Table:
        """Build a node's responses to the senders in `asked`, with one row of values per requested id."""
        total_address = EVERYONE if level == 1 else node // self.fan_in
        return _build_messages(
            node,
            asked.senders,
            asked.ids[asked.places],
            values[asked.places],
            total_address,
            total,
        )


def _aggregate_up(tree: Tree, level: int, width: int, mail: pa.Table) -> pa.Table:
    inbox = Inbox(mail)
    return tree.upward(
        level, mail["address"][0].as_py(), inbox.ids, inbox.sums(width), inbox.total()
    )


def _distribute_down(
    tree: Tree, level: int, width: int, asked: pa.Table, answers: pa.Table
) -> pa.Table:
    inbox = Inbox(answers)
    return tree.downward(
        level,
        answers["address"][0].as_py(),
        Inbox(asked),
        inbox.sums(width),
        inbox.total(),
    )


def by_address(rows: DataFrame, nodes: int) -> GroupedData:
    """Group rows by `address`, with one partition for each of the `nodes` addresses."""
    return rows.repartitionById(nodes, "address").groupBy("address")


def expand_broadcast_messages(mail: DataFrame, nodes: int) -> DataFrame:
    """Replicate messages addressed to `EVERYONE` to each of the `nodes` addresses."""
    addresses = f"IF(address = {EVERYONE}, sequence(0, {nodes - 1}), array(address))"
    return mail.selectExpr(f"explode({addresses}) AS address", "* EXCEPT (address)")


class MessageRouter:
    """Routes messages between blocks and solvers. A block must always send the ids in its (address, ids) row."""

    def __init__(self, tree: Tree, block_ids: DataFrame):
        self.tree = tree
        # Each relay's senders and requested ids never change, so compute them once by sending ids without values.
        self._asked = {}
        messages = block_ids.selectExpr(
            "*", "0 AS sender", "CAST(array() AS array<double>) AS values"
        )
        for level in range(1, tree.top):
            self._asked[level] = messages = materialize(
                self._relayed_up(messages, level - 1, 0)
            )

    def _relayed_up(self, mail: DataFrame, level: int, width: int) -> DataFrame:
        aggregate = partial(_aggregate_up, self.tree, level, width)
        return by_address(mail, self.tree.nodes(level)).applyInArrow(
            lambda messages: aggregate(messages), MAIL
        )

    def up(self, mail: DataFrame, width: int) -> GroupedData:
        """Aggregate the blocks' `upward` messages up the tree and group them by solver."""
        for level in self._asked:
            mail = self._relayed_up(mail, level, width)
        num_solvers = self.tree.nodes(self.tree.top)
        return by_address(expand_broadcast_messages(mail, num_solvers), num_solvers)

    def down(self, mail: DataFrame, width: int) -> DataFrame:
        """Route the solvers' `downward` messages back to the blocks."""
        for level in reversed(self._asked):
            mail = self._relayed_down(mail, level, width)
        return expand_broadcast_messages(mail, self.tree.blocks)

    def _relayed_down(self, mail: DataFrame, level: int, width: int) -> DataFrame:
        distribute = partial(_distribute_down, self.tree, level, width)
        requests, responses = (
            by_address(df, self.tree.nodes(level)) for df in (self._asked[level], mail)
        )
        return requests.cogroup(responses).applyInArrow(
            lambda left, right: distribute(left, right), MAIL
        )
