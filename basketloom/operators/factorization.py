"""Fits factor models to the customer-item matrix by alternating least squares (ALS).

MLlib's ALS minimises the same loss, but it keeps all buyers of an item in one task, takes only
32-bit ids, works in single precision and cannot warm-start from saved factors.

The pairs are partitioned once by customer into *blocks*. In each iteration, a block receives its item factors,
solves for its customer factors, and sends each item's partial moments up an aggregation tree (see `relays`) to
the *solver* that owns the item. The solved factors return along the same path. Message volume is thus linear in
the number of pairs, no pair is ever joined, and no task receives messages from all blocks, even for a hot item.
A customer too large for one block is *spread* across all blocks and solved from partial moments, like an item.
When a few blocks would share one solver, each solves the items locally, which halves the number of stages.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.folders import RollingCheckpoint, materialize
from basketloom.functions.draws import uniform_fraction
from basketloom.model import FactorModel, ModelSettings
from basketloom.operators.arrays import as_lists, as_vectors, flat_values
from basketloom.operators.least_squares import (
    gram_matrix,
    solve_normal_equations,
    unpack_upper_triangles,
)
from basketloom.operators.relays import (
    EVERYONE,
    MAIL,
    Inbox,
    MessageRouter,
    Tree,
    by_address,
    expand_broadcast_messages,
)
from basketloom.operators.skew import join_dimension

PAIRS_PER_BLOCK = 250_000

# Below this many pairs, the overhead of another block outweighs the added parallelism.
_LEAST_PAIRS_PER_BLOCK = 30_000
_FEW_BLOCKS = 8
_STAGES_PER_STORED_STATE = 10

_BLOCK = """address int, customer_ids array<bigint>, spread array<boolean>, sizes array<int>, item_ids array<bigint>,
    items array<int>, item_ratings array<double>, buyers array<int>, buyer_ratings array<double>"""


def _pack_block(pairs: pa.Table) -> pa.Table:
    """Pack a block into one row, with block-local indices of each customer's `items` and each item's `buyers`.

    The parallel rating arrays are left empty if all ratings are 1.
    """
    pairs = pairs.sort_by([("customer_id", "ascending"), ("item_id", "ascending")])
    customer_ids, first_indices, customer_indices, sizes = np.unique_all(
        pairs["customer_id"].to_numpy()
    )
    item_ids, item_indices = np.unique_inverse(pairs["item_id"].to_numpy())
    ratings = pairs["rating"].to_numpy()
    item_order = np.argsort(item_indices, kind="stable")
    n_stored_ratings = len(ratings) * (ratings != 1).any()
    columns = {
        "customer_ids": customer_ids,
        "spread": pairs["spread"].to_numpy()[first_indices],
        "sizes": sizes.astype(np.int32),
        "item_ids": item_ids,
        "items": item_indices.astype(np.int32),
        "item_ratings": ratings[:n_stored_ratings],
        "buyers": customer_indices[item_order].astype(np.int32),
        "buyer_ratings": ratings[item_order[:n_stored_ratings]],
    }
    return pa.table(
        {"address": pairs["address"][:1]}
        | {name: as_lists(v, [len(v)]) for name, v in columns.items()}
    )


class _Groups(NamedTuple):
    """Flattened adjacency lists for a set of customers or items. `ratings` is empty if all ratings are 1."""

    sizes: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of_customers(cls, block: pa.Table) -> "_Groups":
        return cls(
            *(flat_values(block[name]) for name in ("sizes", "items", "item_ratings"))
        )

    @classmethod
    def of_items(cls, block: pa.Table) -> "_Groups":
        items, buyers, ratings = (
            flat_values(block[name]) for name in ("items", "buyers", "buyer_ratings")
        )
        return cls(np.bincount(items), buyers, ratings)

    def only(self, chosen: np.ndarray) -> "_Groups":
        pair_mask = np.repeat(chosen, self.sizes)
        return _Groups(
            self.sizes[chosen],
            self.partners[pair_mask],
            self.ratings[pair_mask[: len(self.ratings)]],
        )

    def moments(
        self, features: np.ndarray, settings: ModelSettings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (group indices, moment matrices), batching equal-sized groups into one matrix multiplication.

        Each pair's terms are scaled by their weight in the loss relative to a rating of 1.
        """
        augmented = np.column_stack([features, np.ones(len(features))])
        offsets = np.cumsum(self.sizes) - self.sizes
        size_order = np.argsort(self.sizes, kind="stable")
        for group_indices in filter(
            len,
            np.split(size_order, np.flatnonzero(np.diff(self.sizes[size_order])) + 1),
        ):
            pair_indices = offsets[group_indices, None] + np.arange(
                self.sizes[group_indices[0]]
            )
            weighted = batch = augmented.take(self.partners[pair_indices], axis=0)
            if len(self.ratings):
                ratings = self.ratings[pair_indices]
                alpha = settings.alpha
                weighted = batch * (ratings[:, :, None] if settings.implicit else 1)
                weighted[:, :, -1] = (
                    (1 + alpha * ratings) / (1 + alpha)
                    if settings.implicit
                    else ratings
                )
            moments = batch.transpose(0, 2, 1) @ weighted
            moments[:, -1, -1] = pair_indices.shape[1]
            yield group_indices, moments

    def folded_moments(
        self, features: np.ndarray, settings: ModelSettings
    ) -> np.ndarray:
        rows, columns = np.triu_indices(settings.rank + 1)
        upper_triangles = np.empty((len(self.sizes), len(rows)))
        for group_indices, moments in self.moments(features, settings):
            upper_triangles[group_indices] = moments[:, rows, columns]
        return upper_triangles


def _moment_width(settings: ModelSettings) -> int:
    return math.comb(settings.rank + 2, 2)


@dataclass(frozen=True)
class _ALSSteps:
    """Message handlers for blocks and solvers. The total sent with the messages is a Gram matrix."""

    settings: ModelSettings
    trees: dict[str, Tree]
    filled_blocks: int

    def _gram(self, inbox: Inbox) -> np.ndarray:
        shape = (self.settings.rank,) * 2
        total = inbox.total()
        return np.zeros(shape) if total is None else total.reshape(shape)

    def _if_needed(self, gram: np.ndarray) -> np.ndarray | None:
        return gram if self.settings.implicit else None

    def _vectors(self, messages: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the factors a block received for one side, sorted by id, and that side's Gram matrix."""
        inbox = Inbox(messages.filter(pc.equal(messages["side"], side)))
        return inbox.sums(self.settings.rank), self._gram(inbox)

    def _items(
        self, block: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item factors and Gram matrix, solving locally if the block received all partial moments."""
        if messages["side"][0].as_py() != "shares":
            return self._vectors(messages, "item")
        inbox, features = self._solve(messages)
        return (
            features[np.searchsorted(inbox.ids, flat_values(block["item_ids"]))],
            features.T @ features,
        )

    def _send(
        self,
        block: pa.Table,
        side: str,
        ids: np.ndarray,
        moments: np.ndarray,
        gram: np.ndarray,
    ) -> pa.Table:
        return self.trees[side].upward(
            0, block["address"][0].as_py(), ids, moments, self._if_needed(gram)
        )

    def spread_customer_shares(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        (items, gram), is_spread = self._vectors(messages, "item"), flat_values(
            block["spread"]
        )
        moments = (
            _Groups.of_customers(block)
            .only(is_spread)
            .folded_moments(items, self.settings)
        )
        return self._send(
            block,
            "user",
            flat_values(block["customer_ids"])[is_spread],
            moments,
            gram / self.filled_blocks,
        )

    def _customers(
        self, block: pa.Table, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's customer factors and its contribution to the user Gram matrix."""
        (items, gram), groups = self._items(block, messages), _Groups.of_customers(
            block
        )
        users = np.empty((len(groups.sizes), self.settings.rank))
        is_spread = flat_values(block["spread"])
        for customer_indices, moments in groups.moments(items, self.settings):
            users[customer_indices] = solve_normal_equations(
                moments, self.settings, gram
            )
        # Spread customers span multiple blocks, so their Gram matrix contribution comes from their solvers.
        users[is_spread], spread_gram = self._vectors(messages, "user")
        return (
            users,
            users[~is_spread].T @ users[~is_spread] + spread_gram / self.filled_blocks,
        )

    def whole_customer_rows(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        is_local, (users, _) = ~flat_values(block["spread"]), self._customers(
            block, messages
        )
        return pa.table(
            {
                "id": flat_values(block["customer_ids"])[is_local],
                "features": as_vectors(users[is_local]),
            }
        )

    def item_shares(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        users, gram = self._customers(block, messages)
        moments = _Groups.of_items(block).folded_moments(users, self.settings)
        return self._send(block, "item", flat_values(block["item_ids"]), moments, gram)

    def _solve(self, partial_moments: pa.Table) -> tuple[Inbox, np.ndarray]:
        inbox = Inbox(partial_moments)
        moments = unpack_upper_triangles(
            inbox.sums(_moment_width(self.settings)), self.settings.rank
        )
        return inbox, solve_normal_equations(moments, self.settings, self._gram(inbox))

    def solved_rows(self, partial_moments: pa.Table) -> pa.Table:
        inbox, features = self._solve(partial_moments)
        return pa.table({"id": inbox.ids, "features": as_vectors(features)})

    def answers(self, side: str, partial_moments: pa.Table) -> pa.Table:
        tree, (inbox, features) = self.trees[side], self._solve(partial_moments)
        gram = self._if_needed(features.T @ features)
        return tree.downward(
            tree.top, partial_moments["address"][0].as_py(), inbox, features, gram
        )


class PurchaseMatrix:
    """Distinct (customer_id, item_id) pairs, partitioned into blocks once for reuse across model fits.

    `rating` must be finite, and non-negative for an implicit model. It defaults to 1 if the column is absent.
    """

    def __init__(self, pairs: DataFrame):
        rating_expr = (
            "double(rating) AS rating" if "rating" in pairs.columns else "1D AS rating"
        )
        ratings = materialize(pairs.selectExpr("customer_id", "item_id", rating_expr))
        self.pairs = ratings.drop("rating")
        degrees = ratings.groupBy("customer_id").count()
        is_spread = F.col("count") > PAIRS_PER_BLOCK // 2
        n_pairs, n_spread = (
            value or 0
            for value in degrees.select(F.sum("count"), F.count_if(is_spread)).first()
        )
        parallelism = min(
            pairs.sparkSession.sparkContext.defaultParallelism,
            n_pairs // _LEAST_PAIRS_PER_BLOCK,
        )
        self._n_blocks = max(1, math.ceil(n_pairs / PAIRS_PER_BLOCK), parallelism)

        flagged = ratings.withColumn("spread", F.lit(False))
        if n_spread:
            spread_counts = materialize(degrees.filter(is_spread))
            flagged = join_dimension(
                ratings, spread_counts, "customer_id", "left", counts=spread_counts
            ).selectExpr(*ratings.columns, "count IS NOT NULL AS spread")
        address = F.expr(
            f"int(pmod(xxhash64(customer_id, IF(spread, item_id, 0)), {self._n_blocks}))"
        )
        partitioned = by_address(flagged.withColumn("address", address), self._n_blocks)
        self._blocks = materialize(partitioned.applyInArrow(_pack_block, _BLOCK))

        # For each side solved from partial moments, record the ids per block and their total and distinct counts.
        self._shared_ids = {
            "item": self._blocks.selectExpr("address", "item_ids AS ids")
        }
        block_items = self._shared_ids["item"].selectExpr("posexplode(ids)")
        stats = block_items.selectExpr(
            "count_if(pos = 0)", "count(*)", "approx_count_distinct(col)"
        ).first()
        self._filled_blocks = stats[0]
        self._volumes = {"item": stats[1:]}
        if n_spread:
            spread_ids_expr = (
                "filter(customer_ids, (id, place) -> spread[place]) AS ids"
            )
            self._shared_ids["user"] = self._blocks.selectExpr(
                "address", spread_ids_expr
            )
            self._volumes["user"] = min(n_pairs, n_spread * self._n_blocks), n_spread

    def _at_blocks(
        self, messages: DataFrame, func: Callable[..., pa.Table], schema: str = MAIL
    ) -> DataFrame:
        grouped_blocks, grouped_messages = (
            by_address(df, self._n_blocks) for df in (self._blocks, messages)
        )
        return grouped_blocks.cogroup(grouped_messages).applyInArrow(
            lambda b, m: func(b, m) if b else pa.table({}), schema
        )

    def fit(
        self, settings: ModelSettings, start: DataFrame | None = None
    ) -> FactorModel:
        """Fit a model. Each iteration solves for the customer factors, then the item factors.

        `start` must contain a vector for every item in the matrix. If omitted, the initial factors are
        generated from the seed and the item ids. This method is thread-safe.
        """
        width = _moment_width(settings)
        trees = {
            side: Tree.sized(self._n_blocks, *volume, width)
            for side, volume in self._volumes.items()
        }
        routers = {
            side: MessageRouter(tree, self._shared_ids[side])
            for side, tree in trees.items()
        }
        steps = _ALSSteps(settings, trees, self._filled_blocks)
        has_spread_customers = "user" in trees

        def run_solvers(
            side: str,
            messages: DataFrame,
            func: Callable[[pa.Table], pa.Table],
            schema: str,
        ) -> DataFrame:
            partial_moments = self._at_blocks(
                messages,
                steps.item_shares if side == "item" else steps.spread_customer_shares,
            )
            return (
                routers[side]
                .up(partial_moments, width)
                .applyInArrow(lambda received: func(received), schema)
            )

        def update_factors(side: str, messages: DataFrame) -> DataFrame:
            updates = run_solvers(
                side,
                messages,
                lambda partial_moments: steps.answers(side, partial_moments),
                MAIL,
            )
            return (
                routers[side]
                .down(updates, settings.rank)
                .withColumn("side", F.lit(side))
            )

        def with_spread_customers(messages: DataFrame) -> DataFrame:
            return (
                messages.union(update_factors("user", messages))
                if has_spread_customers
                else messages
            )

        def replicate_item_moments(messages: DataFrame) -> DataFrame:
            all_addresses = f"explode(sequence(0, {self._n_blocks - 1})) AS address"
            return self._at_blocks(messages, steps.item_shares).selectExpr(
                all_addresses, "* EXCEPT (address)", "'shares' side"
            )

        solve_locally = (
            self._n_blocks <= _FEW_BLOCKS
            and trees["item"].ranges == (1, 1)
            and not has_spread_customers
        )
        checkpoint_interval = max(
            1,
            _STAGES_PER_STORED_STATE // (1 if solve_locally else 2 * trees["item"].top),
        )
        messages, checkpoint = self._first_mail(settings, start), RollingCheckpoint()
        for iteration in range(1, settings.iterations):
            messages = (
                replicate_item_moments(messages)
                if solve_locally
                else update_factors("item", with_spread_customers(messages))
            )
            # Checkpoint messages that are read twice, or the query plan would double with every iteration.
            is_read_twice = has_spread_customers or iteration == settings.iterations - 1
            if is_read_twice or iteration % checkpoint_interval == 0:
                messages = checkpoint.advance(messages)

        all_messages = with_spread_customers(messages)
        users = self._at_blocks(
            all_messages, steps.whole_customer_rows, schemas.FACTORS_SCHEMA
        )
        if has_spread_customers:
            users = users.union(
                run_solvers("user", messages, steps.solved_rows, schemas.FACTORS_SCHEMA)
            )
        items = run_solvers(
            "item", all_messages, steps.solved_rows, schemas.FACTORS_SCHEMA
        )
        factors = materialize(FactorModel(users, items).stacked())
        return FactorModel(
            *(
                factors.filter(F.col("side") == side).drop("side")
                for side in ("user", "item")
            )
        )

    def _first_mail(
        self, settings: ModelSettings, start: DataFrame | None
    ) -> DataFrame:
        block_items = self._blocks.selectExpr("address", "explode(item_ids) AS id")

        def with_initial_factors(ids: DataFrame) -> DataFrame:
            return (
                _init_random_factors(ids, settings)
                if start is None
                else ids.join(start, "id")
            )

        messages = with_initial_factors(block_items).selectExpr(
            "address", "0 AS sender", "array(id) AS ids", "features AS values"
        )
        if settings.implicit:
            gram = np.nan_to_num(
                gram_matrix(
                    with_initial_factors(block_items.select("id").distinct()), settings
                )
            )
            gram_message = F.lit(EVERYONE), F.lit(0), F.array(), F.lit(gram.ravel())
            messages = messages.union(
                block_items.sparkSession.range(1, numPartitions=1).select(*gram_message)
            )
        return expand_broadcast_messages(messages, self._n_blocks).withColumn(
            "side", F.lit("item")
        )


def _init_random_factors(ids: DataFrame, settings: ModelSettings) -> DataFrame:
    # Centred and scaled so that each vector's expected squared norm is 1.
    scale = (12 / settings.rank) ** 0.5
    weights = F.transform(
        F.expr(f"sequence(1, {settings.rank})"),
        lambda dim: (uniform_fraction(settings.seed, "start", "id", dim) - 0.5) * scale,
    )
    return ids.withColumn("features", weights)


def train(pairs: DataFrame, settings: ModelSettings) -> FactorModel:
    """Fit a model to distinct pairs from seeded random factors. `rating` defaults to 1 if the column is absent."""
    return PurchaseMatrix(pairs).fit(settings)


def warm_start_model(
    pairs: DataFrame, items: DataFrame, settings: ModelSettings
) -> FactorModel:
    """Warm-start a model from saved item factors, using only the distinct pairs whose item has a saved vector."""
    matched_pairs = join_dimension(
        pairs, items.selectExpr("id AS item_id"), "item_id", "left_semi"
    )
    return PurchaseMatrix(matched_pairs).fit(settings, start=items)
