"""Random forests of fully grown trees.

A fully grown tree has about as many nodes as it has rows, so a forest of hundreds is larger than its
data. Here neither rows nor trees pass through the driver: rows are dealt to (tree, node) groups, which
tasks grow to the end, and the trees are stored as a table. Nodes with too many rows for one task are
split first, from counts that Spark adds up over all rows. The driver sees only those few splits.

Predictions are the mean over the trees of the mean label in a row's leaf; for labels 0 and 1 that is
the probability of 1, and splits by variance are those by Gini impurity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import stored

#: The most rows of a node that one task grows.
TASK_ROWS = 1_000_000
#: About as many nodes of a forest, and as many rows, meet in one task for predictions.
TASK_NODES, BLOCK_ROWS = 4_000_000, 1_000_000
#: Rows that go down a tree together; their features stay in the processor's cache.
CACHED_ROWS = 1 << 15
#: What a tree keeps for each node; a leaf has feature -1, and the right child follows the left one.
NODE = {"feature": np.int16, "cut": np.uint16, "left": np.int32, "value": np.float64}
TREES = "tree int, node int, " + ", ".join(f"{name} binary" for name in NODE)
Tree = dict[str, np.ndarray]


# ---------------------------------------------------------------- rows

def split_points(rows: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    """Ascending upper bounds of the bins of each feature: between all its values if there are at most
    ``max_bins``, else at its quantiles."""
    pairs = F.inline(F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v"))
                               for i, c in enumerate(features)]))
    values = rows.select(pairs).where("v is not null and not isnan(v)").distinct()
    sizes = {r.f: r.n for r in values.groupBy("f").agg(F.count("*").alias("n")).collect()}
    few = [i for i in range(len(features)) if sizes.get(i, 0) <= max_bins]
    many = [i for i in range(len(features)) if i not in few]
    points: list[list[float]] = [[] for _ in features]
    seen: dict[int, list[float]] = {i: [] for i in few}
    for r in values.where(F.col("f").isin(few)).collect():
        seen[r.f].append(r.v)
    for i, found in seen.items():
        ordered = sorted(found)
        points[i] = [(a + b) / 2 for a, b in zip(ordered, ordered[1:])]
    if many:
        shares = [k / max_bins for k in range(1, max_bins)]
        for i, found in zip(many, rows.approxQuantile([features[i] for i in many], shares, 0.1 / max_bins)):
            points[i] = sorted(set(found))
    return points


def bin_codes(features: list[str], points: list[list[float]]) -> Column:
    """The bins of a row's features, two bytes each."""
    bounds = [np.array(p) for p in points]

    @F.pandas_udf("binary")
    def codes(*columns: pd.Series) -> pd.Series:
        bins = np.stack([np.searchsorted(b, c.to_numpy(np.float64, na_value=np.nan)) for b, c in zip(bounds, columns)], axis=1)
        return pd.Series(bins.astype(np.uint16).view(f"V{2 * len(bounds)}").ravel().tolist())

    return codes(*[F.col(c).cast("double") for c in features])


def unpacked(codes: pd.Series, n_features: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint16).reshape(-1, n_features)


def records(rows: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    """Coded rows as numpy records, with their copies as weight."""
    out = np.zeros(len(rows), kind)
    out["key"], out["label"], out["weight"] = rows["key"], rows["label"], rows["copies"]
    out["codes"] = unpacked(rows["codes"], kind["codes"].shape[0])
    return out


def poisson(mean: int, u: np.ndarray) -> np.ndarray:
    """The Poisson counts that belong to the probabilities ``u``."""
    reach = 12 * math.sqrt(mean) + 20
    k = np.arange(max(0, int(mean - reach)), int(mean + reach))
    log_factorial = math.lgamma(k[0] + 1) + np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return k[0] + np.searchsorted(np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial))[:-1], u)


def chances(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row. It depends on the row, the tree and the seed only, so every task
    draws the same."""
    z = key.astype(np.uint64) + np.uint64(((seed << 20) + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def drawn(key: np.ndarray, copies: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the tree's sample with replacement."""
    u = chances(key, tree, seed)
    out = np.zeros(len(key), np.int64)
    for n in np.unique(copies):
        same = copies == n
        out[same] = poisson(int(n), u[same])
    return out


# ---------------------------------------------------------------- trees

def drawn_features(n_nodes: int, n_features: int, per_split: int, rng: np.random.Generator) -> np.ndarray:
    """The features that each node may split on."""
    if per_split >= n_features:
        return np.tile(np.arange(n_features), (n_nodes, 1))
    return np.argsort(rng.random((n_nodes, n_features)), axis=1)[:, :per_split]


def cells(group: np.ndarray, n_groups: int, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The groups that occur, in order, and the sums of ``amounts`` in each. The first amounts are above 0."""
    if n_groups <= 4 * len(group) + 1000:
        sums = [np.bincount(group, a, n_groups) for a in amounts]
        found = np.flatnonzero(sums[0])
        return found, *[a[found] for a in sums]
    places = len(group).bit_length()
    if n_groups.bit_length() + places < 64:  # plain numbers sort much faster than positions
        both = np.sort(group << places | np.arange(len(group)))
        order, ordered = both & ((1 << places) - 1), both >> places
    else:
        order = np.argsort(group, kind="stable")
        ordered = group[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], *[np.add.reduceat(a.take(order), first) for a in amounts]


def best_cuts(node: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """For cells in order of node and bin: the nodes, the cell after which the variance falls most if the
    node is cut there, and by how much it falls (times the node's weight)."""
    first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    size = np.diff(np.append(first, len(node)))
    node_weight, node_total = np.add.reduceat(weight, first), np.add.reduceat(total, first)
    spread = lambda a: np.repeat(a, size)
    below, sums = np.cumsum(weight), np.cumsum(total)
    below = below - spread(below[first] - weight[first])
    sums = sums - spread(sums[first] - total[first])
    above = spread(node_weight) - below
    above[first + size - 1] = np.inf  # nothing lies above the last cell
    gain = (sums - below * spread(node_total / node_weight)) ** 2 * spread(node_weight) / (below * above)
    most = np.maximum.reduceat(gain, first)
    hits = np.flatnonzero(gain == spread(most))
    return node[first], hits[np.searchsorted(hits, first)], most


def grown_tree(codes: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, per_split: int,
               rng: np.random.Generator) -> Tree:
    """A tree of up to ``depth`` levels of splits, until no split makes a leaf's labels more alike."""
    n_features, n_bins = codes.shape[1], int(codes.max()) + 1
    flat, row = codes.ravel(), np.arange(len(label)) * n_features  # where the codes of each row begin
    node, levels, made = np.zeros(len(label), np.int64), [], 1
    n_nodes = 1
    for level in range(depth + 1):
        heavy = np.bincount(node, weight, n_nodes)
        value = np.bincount(node, weight * label, n_nodes) / heavy
        apart = label - value.take(node)
        total = weight * apart
        least = 1e-24 * heavy * (1 + value ** 2)  # below this, labels differ by rounding only
        feature, cut = np.full(n_nodes, -1, np.int16), np.zeros(n_nodes, np.uint16)
        left = np.zeros(n_nodes, np.int32)
        levels.append({"feature": feature, "cut": cut, "left": left, "value": value})
        mixed = np.bincount(node, weight * apart ** 2, n_nodes) > least
        if level == depth or not mixed.any():
            break
        if not mixed.all():
            keep = np.flatnonzero(mixed.take(node))
            row, label, weight, total, node = (a.take(keep) for a in (row, label, weight, total, node))
        best, choice = least.copy(), drawn_features(n_nodes, n_features, per_split, rng)
        first = node * n_bins
        for k in range(choice.shape[1]):
            group, *sums = cells(first + flat.take(row + choice[:, k].take(node)), n_nodes * n_bins, weight, total)
            at, where, gain = best_cuts(group // n_bins, *sums)
            better = gain > best[at]
            at, where = at[better], where[better]
            best[at], feature[at], cut[at] = gain[better], choice[at, k], group[where] % n_bins
        split = feature >= 0
        if not split.any():
            break
        place = np.cumsum(split) - 1
        left[split] = made + 2 * place[split]
        if not split[mixed].all():
            keep = np.flatnonzero(split.take(node))
            row, label, weight, node = (a.take(keep) for a in (row, label, weight, node))
        node = 2 * place.take(node) + (flat.take(row + feature.take(node)) > cut.take(node))
        n_nodes = 2 * int(split.sum())
        if n_nodes <= 1 << 16:  # numbers this small sort fast, and sums over rows in node order stay in the processor's cache
            order = np.argsort(node.astype(np.uint16), kind="stable")
            row, label, weight, node = (a.take(order) for a in (row, label, weight, node))
        made += n_nodes
    return {name: np.concatenate([part[name] for part in levels]) for name in NODE}


def leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    at = np.zeros(len(codes), np.int32)
    if tree["feature"][0] < 0:
        return at
    flat, n_features, inner = codes.ravel(), codes.shape[1], tree["feature"] >= 0
    # What a node says in one number: the left child, the cut and the feature.
    says = tree["left"].astype(np.int64) << 32 | tree["cut"].astype(np.int64) << 16 | tree["feature"] * inner
    for first in range(0, len(codes), CACHED_ROWS):
        rows = np.arange(first, min(first + CACHED_ROWS, len(codes)))
        here = np.full(len(rows), says[0])
        while len(rows):
            at[rows] = to = (here >> 32) + (flat.take(rows * n_features + (here & 0xFFFF)) > (here >> 16 & 0xFFFF))
            more = np.flatnonzero(inner.take(to))
            rows, here = rows.take(more), says.take(to.take(more))
    return at


def packed(tree: Tree) -> list[bytes]:
    return [tree[name].astype(kind).tobytes() for name, kind in NODE.items()]


def unpacked_tree(row) -> Tree:
    return {name: np.frombuffer(getattr(row, name), kind) for name, kind in NODE.items()}


# ---------------------------------------------------------------- the forest

class DeepForest(Estimator):
    """A forest of ``n_trees`` trees, each grown on its own sample with replacement until its leaves are
    pure or ``max_depth`` is reached. ``feature_subset`` is "all", or "sqrt" for the square root of their
    number at each split."""

    def __init__(self, features: list[str], label: str, prediction: str, n_trees: int, max_depth: int,
                 feature_subset: str, max_bins: int, seed: int):
        super().__init__()
        self.features, self.label, self.prediction = features, label, prediction
        self.n_trees, self.max_depth, self.max_bins, self.seed = n_trees, max_depth, max_bins, seed
        self.per_split = len(features) if feature_subset == "all" else math.ceil(math.sqrt(len(features)))

    def _fit(self, dataset: DataFrame) -> DeepForestModel:
        points = split_points(dataset, self.features, self.max_bins)
        coded = dataset.where(F.col(self.label).isNotNull()).select(
            bin_codes(self.features, points).alias("codes"), F.col(self.label).cast("double").alias("label"))
        rows = stored(coded.groupBy("codes", "label").agg(F.count("*").alias("copies"))
                      .withColumn("key", F.xxhash64("codes", "label")))
        n_rows = rows.count()
        if not n_rows:
            raise ValueError(f"no row has a {self.label} to learn from")
        tops = self._tops(rows, n_rows)
        parts = min(rows.sparkSession.sparkContext.defaultParallelism * 3, self.n_trees)
        if n_rows <= TASK_ROWS:
            grown = (rows.mapInPandas(self._copied(parts), "part int, rows binary").repartitionById(parts, "part")
                     .groupBy("part").applyInPandas(self._whole_grower(parts), TREES))
        else:
            grown = (rows.mapInPandas(self._dealt(tops), "tree int, node int, rows binary")
                     .repartition(parts, "tree", "node").groupBy("tree", "node")
                     .applyInPandas(self._grower(tops), TREES))
        trees = stored(grown)
        if any(len(top["feature"]) > 1 for top in tops):
            upper = [(t, -1, *packed(top)) for t, top in enumerate(tops)]
            trees = trees.unionByName(rows.sparkSession.createDataFrame(upper, TREES))
        nodes = trees.agg(F.sum(F.length("feature")) / NODE["feature"]().nbytes).first()[0]
        return DeepForestModel(trees, {"features": self.features, "prediction": self.prediction, "points": points,
                                       "n_trees": self.n_trees, "n_nodes": int(nodes)})

    def _record(self) -> np.dtype:
        return np.dtype([("key", np.int64), ("label", np.float64), ("weight", np.int32),
                         ("codes", np.uint16, (len(self.features),))])

    def _copied(self, parts: int):
        """Gives each part all rows, many in one value; their weight is the number of their copies."""
        record = self._record()

        def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield pd.DataFrame({"part": range(parts), "rows": [records(rows, record).tobytes()] * parts})

        return copy

    def _whole_grower(self, parts: int):
        """Draws the samples of a part's trees from all rows, and grows the trees."""
        record, seed, per_split, max_depth, n_trees = self._record(), self.seed, self.per_split, self.max_depth, self.n_trees

        def grow(copied: pd.DataFrame) -> pd.DataFrame:
            rows = np.frombuffer(b"".join(copied["rows"]), record)
            rows = rows[np.argsort(rows["key"], kind="stable")]  # the same sums whatever the order of arrival
            key, copies, out = rows["key"].copy(), rows["weight"].astype(np.int64), []
            for tree in range(int(copied["part"].iloc[0]), n_trees, parts):
                weight = drawn(key, copies, tree, seed)
                mine = np.flatnonzero(weight)
                if len(mine):
                    grown = grown_tree(np.ascontiguousarray(rows["codes"][mine]), rows["label"][mine], weight[mine].astype(np.float64),
                                       max_depth, per_split, np.random.default_rng([seed, tree, 0]))
                    out.append((tree, 0, *packed(grown)))
            return pd.DataFrame(out, columns=["tree", "node", *NODE])

        return grow

    def _dealt(self, tops: list[Tree]):
        """Deals each tree's sample to the open leaves of its upper part, many rows in one value."""
        record, seed = self._record(), self.seed

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                every = records(rows, record)
                copies = rows["copies"].to_numpy()
                for tree, top in enumerate(tops):
                    every["weight"] = drawn(every["key"], copies, tree, seed)
                    mine = every[every["weight"] > 0]
                    at = leaves(top, mine["codes"])
                    out = [(tree, int(leaf), mine[at == leaf].tobytes()) for leaf in np.unique(at)]
                    yield pd.DataFrame(out, columns=["tree", "node", "rows"])

        return deal

    def _grower(self, tops: list[Tree]):
        record, seed, per_split, max_depth = self._record(), self.seed, self.per_split, self.max_depth

        def grow(parts: pd.DataFrame) -> pd.DataFrame:
            tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
            rows = np.frombuffer(b"".join(parts["rows"]), record)
            rows = rows[np.argsort(rows["key"], kind="stable")]  # the same sums whatever the order of arrival
            depth = max_depth - int(tops[tree]["depth"][node])
            grown = grown_tree(np.ascontiguousarray(rows["codes"]), rows["label"].copy(), rows["weight"].astype(np.float64),
                               depth, per_split, np.random.default_rng([seed, tree, node]))
            return pd.DataFrame([(tree, node, *packed(grown))], columns=["tree", "node", *NODE])

        return grow

    def _tops(self, rows: DataFrame, n_rows: int) -> list[Tree]:
        """The upper part of each tree: split until one task can grow what is below any leaf."""
        leaf = {"feature": -1, "cut": 0, "left": 0, "value": 0.0, "depth": 0}
        tops = [{name: np.array([v]) for name, v in leaf.items()} for _ in range(self.n_trees)]
        large = {(t, 0) for t in range(self.n_trees)} if n_rows > TASK_ROWS else set()
        while large:
            sums = rows.mapInPandas(self._counts(tops, large), "tree int, node int, feature int, bin int, rows long, weight double, total double")
            sums = sums.groupBy("tree", "node", "feature", "bin").agg(*[F.sum(c).alias(c) for c in ("rows", "weight", "total")])
            cuts = sums.groupBy("tree", "node").applyInPandas(
                best_split, "tree int, node int, feature int, bin int, below long, above long").collect()
            large = set()
            for r in sorted(cuts):
                top = tops[r.tree]
                left, depth = len(top["feature"]), top["depth"][r.node] + 1
                top["feature"][r.node], top["cut"][r.node], top["left"][r.node] = r.feature, r.bin, left
                for name, v in (leaf | {"depth": depth}).items():
                    top[name] = np.append(top[name], [v, v])
                large |= {(r.tree, left + k) for k, n in enumerate((r.below, r.above)) if n > TASK_ROWS and depth < self.max_depth}
        return tops

    def _counts(self, tops: list[Tree], large: set[tuple[int, int]]):
        """Rows, weights and label sums per bin of the features that each of the ``large`` nodes draws."""
        n_features, seed, per_split = len(self.features), self.seed, self.per_split
        choice = {(t, n): drawn_features(1, n_features, per_split, np.random.default_rng([seed, t, n, 1]))[0] for t, n in large}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                codes, key = unpacked(rows["codes"], n_features), rows["key"].to_numpy()
                label, copies = rows["label"].to_numpy(), rows["copies"].to_numpy()
                for tree in sorted({t for t, _ in large}):
                    weight = drawn(key, copies, tree, seed)
                    at = np.where(weight > 0, leaves(tops[tree], codes), -1)
                    for node in np.unique(at):
                        mine = at == node
                        for f in choice.get((tree, int(node)), ()):
                            w = weight[mine].astype(np.float64)
                            bins, n, heavy, total = cells(codes[mine, f].astype(np.int64), 1 << 16, np.ones(len(w)), w, w * label[mine])
                            yield pd.DataFrame({"tree": tree, "node": int(node), "feature": int(f), "bin": bins,
                                                "rows": n.astype(np.int64), "weight": heavy, "total": total})

        return count


def best_split(sums: pd.DataFrame) -> pd.DataFrame:
    """The best cut of one node from its sums per feature and bin; none if no cut helps."""
    sums = sums.sort_values(["feature", "bin"], ignore_index=True)
    features, where, gain = best_cuts(sums["feature"].to_numpy(), sums["weight"].to_numpy(), sums["total"].to_numpy())
    k = int(np.argmax(gain))
    cut = sums.iloc[[where[k]]][["tree", "node", "feature", "bin"]]
    mine = sums[sums["feature"] == features[k]]
    below = mine["rows"][mine["bin"] <= cut["bin"].iloc[0]].sum()
    return cut.assign(below=below, above=mine["rows"].sum() - below)[: int(gain[k] > 1e-12)]


class TreesModel(Model, MLReadable, MLWritable):
    """The trees as a table, and what is needed to read them."""

    def __init__(self, trees: DataFrame, settings: dict):
        super().__init__()
        self.trees, self.settings = trees, settings

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader(cls)


class DeepForestModel(TreesModel):
    """A forest that predicts the mean over its trees."""

    @property
    def toDebugString(self) -> str:
        s = self.settings
        return f"{s['n_trees']} trees with {s['n_nodes']} nodes on {dict(zip(s['features'], s['points']))}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with the prediction. Equal rows are predicted once. They travel in pieces of many rows:
        blocks of pieces meet groups of trees, and the sums of the groups are added."""
        s, n_features = self.settings, len(self.settings["features"])
        coded = dataset.withColumn("_codes", bin_codes(s["features"], s["points"]))
        pieces = stored(coded.select("_codes").distinct().mapInPandas(_piece, "codes binary, n_rows long")
                        .withColumn("piece", F.monotonically_increasing_id()))
        n_rows = pieces.agg(F.sum("n_rows")).first()[0] or 0
        blocks = n_rows // BLOCK_ROWS + 1
        groups = min(s["n_trees"], max(s["n_nodes"] // TASK_NODES + 1, pieces.sparkSession.sparkContext.defaultParallelism // blocks))
        numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = pieces.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)).cast("int")).withColumn("part", numbers(groups))
        right = self.trees.withColumn("part", F.col("tree") % groups).withColumn("block", numbers(blocks))

        def predict(pieces: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            codes = unpacked(pieces["codes"], n_features)
            total = np.zeros(len(codes))
            for _, parts in trees.sort_values(["tree", "node"]).groupby("tree") if len(codes) else ():
                read = {p.node: unpacked_tree(p) for p in parts.itertuples()}
                at = leaves(read.pop(-1), codes) if -1 in read else np.zeros(len(codes), np.int32)
                for node, tree in read.items():
                    mine = np.flatnonzero(at == node)
                    total[mine] += tree["value"][leaves(tree, codes[mine])]
            sums = [part.tobytes() for part in np.split(total, np.cumsum(pieces["n_rows"])[:-1])] if len(codes) else []
            return pd.DataFrame({"piece": pieces["piece"], "part": pieces["part"], "total": sums})

        sums = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
            predict, "piece long, part int, total binary")
        # Added in the order of the groups, so that reruns agree to the last digit.
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("part", "total"))), lambda x: x["total"])
        predicted = pieces.join(sums.groupBy("piece").agg(ordered.alias("totals")), "piece").select("codes", "totals").mapInPandas(
            _mean_of(s["n_trees"], n_features), f"_codes binary, `{s['prediction']}` double")
        return coded.join(predicted, "_codes", "left").drop("_codes")


def _piece(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            yield pd.DataFrame({"codes": [b"".join(rows["_codes"])], "n_rows": [len(rows)]})


def _mean_of(n_trees: int, n_features: int):
    """Takes pieces apart into rows, each with the mean over all trees."""
    def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces in batches:
            for codes, totals in zip(pieces["codes"], pieces["totals"]):
                total = sum(np.frombuffer(t) for t in totals)
                yield pd.DataFrame([*zip(np.frombuffer(codes, f"V{2 * n_features}").tolist(), total / n_trees)])

    return mean


class _TreesWriter(MLWriter):
    def __init__(self, model: TreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"forest": self.model.settings})
        self.model.trees.write.parquet(f"{path}/trees")


class _TreesReader(MLReader):
    def __init__(self, kind: type[TreesModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TreesModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = self.kind(spark.read.parquet(f"{path}/trees"), metadata["forest"])
        model._resetUid(metadata["uid"])
        return model
