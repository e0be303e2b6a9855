"""Absorbing Markov chains estimated from transition counts and solved in Spark, regardless of size."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.operators.keys import join_lookup
from shoptrail.sources.scratch import materialize

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-12
MOVES_PER_PASS = 12
PATIENT_PASSES = 12
GROUP_SIZE = 128

_TRANSITION_SCHEMA = "state string, next string"


class MarkovChain:
    """A Markov chain built from complete walks, given as transition counts (`moves`) from `state` to `next`.

    A null `next` marks the end of a walk, and `converted` indicates whether it ended in a conversion. `states`
    holds each state's `visits`, its `departures` (excluding self-loops), and the `successes` among those departures.
    """

    def __init__(self, moves: DataFrame):
        moves = materialize(moves, "moves")
        # Self-loops count as visits but do not affect where the walk goes next.
        is_departure = ~col("state").eqNullSafe(col("next"))
        conditions = {
            "departures": is_departure,
            "endings": isnull("next"),
            "successes": col("converted"),
        }
        states = moves.groupBy("state").agg(
            F.sum("moves").alias("visits"),
            *(
                F.sum(when(condition, col("moves")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
        self.states = materialize(states, "states")
        transitions = join_lookup(
            moves.filter(is_departure & isnotnull("next")), self.states, ["state"]
        )
        self._steps = materialize(
            transitions.select("state", "next", expr("moves / departures AS p")),
            "steps",
        )

    def conversion_probability(self) -> DataFrame:
        """Return each `state` with the `probability` that a walk from it converts, accurate to `TOLERANCE`.

        Iterates one transition at a time: `won` and `ended` are the cumulative conversion and absorption
        probabilities, and `winning` and `ending` are those of the latest iteration. The conversion rate of unfinished
        walks is bounded by the current minimum and maximum rates across states, so the result converges long before
        all walks are absorbed. Falls back to `solve` if it does not converge within the iteration limit.
        """
        initial_probs = col("successes") / col("departures"), col("endings") / col(
            "departures"
        )
        values = self.states.select("state", *initial_probs, *initial_probs).toDF(
            "state", "won", "ended", "winning", "ending"
        )
        value_cols = values.columns[1:]
        base_values = values.withColumns({"winning": lit(0.0), "ending": lit(0.0)})
        rate = try_divide("winning", "ending")
        residual = 1 - col("ended")
        for _ in range(PATIENT_PASSES):
            min_rate, max_rate, max_residual = (
                value or 0.0
                for value in values.agg(
                    F.min(rate), F.max(rate), F.max(residual)
                ).first()
            )
            if max_residual * (max_rate - min_rate) <= TOLERANCE:
                return values.select(
                    "state",
                    least(col("won") + residual * min_rate, lit(1.0)).alias(
                        "probability"
                    ),
                )
            for _ in range(MOVES_PER_PASS):
                next_values = join_lookup(
                    self._steps, values.withColumnRenamed("state", "next"), ["next"]
                )
                contributions = next_values.select(
                    "state", *(expr(f"p * {name} AS {name}") for name in value_cols)
                ).union(base_values)
                values = contributions.groupBy("state").sum().toDF("state", *value_cols)
            values = materialize(values, "values")
        return self.solve().drop("repeats")

    def solve(self, group_size: int = GROUP_SIZE) -> DataFrame:
        """Return each `state` with its exact conversion `probability` and `repeats`.

        `repeats` is the expected number of departures from the state for a walk that starts there.
        """
        # Model conversion as a state named "", which cannot collide with the prefixed state names.
        # Zero-weight transitions mark the state pairs whose expected visits are needed.
        state = concat(lit("."), "state")
        success = lit("")
        zero_weight = lit(0.0)
        transitions = (
            self._steps.select(state, concat(lit("."), "next"), "p")
            .union(
                self.states.select(state, success, col("successes") / col("departures"))
            )
            .union(self.states.select(success, state, zero_weight))
            .union(self.states.select(state, state, zero_weight))
            .union(self.states.limit(1).select(success, success, zero_weight))
        )
        returns = _compute_return_visits(
            transitions.toDF("state", "next", "p"), group_size
        ).filter(col("next") != success)
        return returns.groupBy(substr("next", lit(2)).alias("state")).agg(
            least(F.max(when(col("state") == success, col("returns"))), lit(1.0)).alias(
                "probability"
            ),
            F.max(when(col("state") == col("next"), col("returns"))).alias("repeats"),
        )


def _compute_return_visits(steps: DataFrame, group_size: int) -> DataFrame:
    """Compute `returns` for each transition: the expected visits to its `state` on a walk starting at its `next`.

    Every state must have a self-loop. States are eliminated in passes, lowest degree first, and paths through them
    become bypass transitions between the remaining states. Back substitution then computes the expected visits for
    only those transitions (Takahashi's equations).
    """
    passes = []
    while not (steps := materialize(steps, "remaining-steps")).isEmpty():
        grouped = materialize(
            _assign_elimination_groups(steps, group_size), "grouped-steps"
        )
        eliminated = grouped.filter(isnotnull("group"))
        bypasses = eliminated.groupBy("group").applyInArrow(
            _compute_bypass_transitions, f"{_TRANSITION_SCHEMA}, p double, group string"
        )
        bypasses = materialize(bypasses, "detours")
        remaining = (
            grouped.filter(isnull("group")).select(*bypasses.columns).union(bypasses)
        )
        steps = remaining.groupBy("state", "next").agg(F.sum("p").alias("p"))
        passes.append((eliminated, bypasses))

    returns = steps.withColumnRenamed("p", "returns")
    for eliminated, bypasses in reversed(passes):
        group_inputs = bypasses.join(returns, ["state", "next"]).unionByName(
            eliminated, allowMissingColumns=True
        )
        group_returns = group_inputs.groupBy("group").applyInArrow(
            _back_substitute_returns, f"{_TRANSITION_SCHEMA}, returns double"
        )
        returns = returns.union(materialize(group_returns, "returns"))
    return returns


def _assign_elimination_groups(steps: DataFrame, size: int) -> DataFrame:
    """Add the `group` of states, if any, whose elimination removes each transition. No transition spans two groups.

    The `size` lowest-degree states form one group. Any other state with a lower degree than all its neighbours
    forms a singleton group.
    """
    edges = steps.select("state", "next").union(steps.select("next", "state"))
    rank = struct(count("*").alias("steps"), xxhash64("state").alias("draw"), "state")
    ranks = materialize(edges.groupBy("state").agg(rank.alias("rank")), "ranks")
    neighbours = edges.join(ranks.withColumnRenamed("state", "next"), "next")
    local_minima = (
        neighbours.groupBy("state")
        .agg(F.min("rank").alias("rank"))
        .filter(col("rank.state") == col("state"))
    )
    singletons = local_minima.select(
        "state", concat(lit("only "), "state").alias("group")
    )
    main_group = (
        ranks.orderBy("rank").limit(size).select("state", lit("").alias("group"))
    )
    groups = materialize(
        main_group.union(singletons)
        .groupBy("state")
        .agg(F.min("group").alias("group")),
        "groups",
    )
    joined = steps.join(groups, "state", "left").join(
        groups.toDF("next", "next_group"), "next", "left"
    )
    membership_flags = isnotnull("group").alias("from_inside"), isnotnull(
        "next_group"
    ).alias("to_inside")
    return joined.select(
        "state",
        "next",
        "p",
        coalesce("group", "next_group").alias("group"),
        *membership_flags,
    )


class _GroupMatrices:
    """A group's transitions as matrices: incoming `entries`, outgoing `exits` and the fundamental matrix `visits`."""

    def __init__(self, steps: pa.Table):
        group_states = steps["state"].filter(steps["from_inside"]).unique()
        self.sources = steps["state"].filter(pc.invert(steps["from_inside"])).unique()
        self.targets = steps["next"].filter(pc.invert(steps["to_inside"])).unique()
        self.rows = _state_indices(steps["state"], group_states, self.sources)
        self.columns = _state_indices(steps["next"], group_states, self.targets)
        size = len(group_states)
        matrix = np.zeros((size + len(self.sources), size + len(self.targets)))
        matrix[self.rows, self.columns] = steps["p"].to_numpy()
        visits = matrix[:size, :size]
        self.exits = matrix[:size, size:]
        self.entries = matrix[size:, :size]
        # Accumulate paths through one pivot state at a time, which keeps unreachable states at exactly 0.
        for pivot in range(size):
            visits += np.outer(
                visits[:, pivot], visits[pivot] / (1 - visits[pivot, pivot])
            )
        self.visits = visits + np.eye(size)

    def connections(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the source-target pairs connected through the group, regardless of weight."""
        size = len(self.visits)
        reachable = np.zeros((size + len(self.sources), size + len(self.targets)), bool)
        reachable[self.rows, self.columns] = True
        for pivot in range(size):
            reachable[reachable[:, pivot].copy()] |= reachable[pivot]
        return np.nonzero(reachable[size:, size:])


def _state_indices(names: pa.ChunkedArray, *state_arrays: pa.Array) -> np.ndarray:
    return pc.index_in(names, pa.concat_arrays(state_arrays)).to_numpy()


def _compute_bypass_transitions(steps: pa.Table) -> pa.Table:
    """Return one transition per source-target pair connected through the group, including zero-weight paths."""
    group = _GroupMatrices(steps)
    rows, columns = group.connections()
    probabilities = (group.entries @ group.visits @ group.exits)[rows, columns]
    endpoints = {"state": group.sources.take(rows), "next": group.targets.take(columns)}
    return pa.table(
        {
            **endpoints,
            "p": probabilities,
            "group": pa.repeat(steps["group"][0], len(probabilities)),
        }
    )


def _back_substitute_returns(rows: pa.Table) -> pa.Table:
    """Compute `returns` for a group's eliminated transitions from the `returns` of its bypass transitions."""
    transitions = rows.filter(rows["returns"].is_null())
    bypasses = rows.filter(rows["returns"].is_valid())
    group = _GroupMatrices(transitions)
    external_visits = np.zeros((len(group.targets), len(group.sources)))
    indices = _state_indices(bypasses["next"], group.targets), _state_indices(
        bypasses["state"], group.sources
    )
    external_visits[indices] = bypasses["returns"].to_numpy()
    exit_probs = group.visits @ group.exits
    reentry_visits = external_visits @ group.entries @ group.visits
    visit_matrix = np.block(
        [
            [group.visits + exit_probs @ reentry_visits, exit_probs @ external_visits],
            [reentry_visits, external_visits],
        ]
    )
    return transitions.select(["state", "next"]).append_column(
        "returns", pa.array(visit_matrix[group.columns, group.rows])
    )
