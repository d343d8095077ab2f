"""Distributed training and scoring of the BiLSTM sentence classifier.

Training is data-parallel model averaging (Zinkevich et al., 2010; Moritz et
al., 2016; Stich, 2019).  The fit rows are dealt into groups by row id, so the
trained model does not depend on the number of cores.  An epoch consists of
several rounds.  In each, every group takes a few steps over its share of rows,
starting from the same weights and Adam moments, and the results are averaged by
row count.  A mini-batch of the model is thus spread over the groups, and up to
``steps_per_epoch`` steps follow each other in an epoch; a larger table gets
more groups, not more steps.

The average is a sum over fixed blocks of the parameter vector, taken in levels
so that no task receives more than ``FAN_IN`` updates.  The driver receives one model
a round; that of an epoch's last round is its checkpoint.  An epoch is
complete once its metrics are written, and a restarted job continues after the
last complete one.

Scoring is a ``mapInPandas`` pass with dropout off, one Arrow batch at a time.

The frozen embedding table is broadcast when it fits under a size limit.  A
larger table stays distributed: every group of rows is cogrouped with the
vectors of the distinct ids it uses, found by a join with one row per (group,
id), so neither the padding id nor any frequent token becomes a hot key.
Training groups are fixed by row id; scoring groups are distinct sequences,
so copies of one message are scored once and never pile up in one task.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.operators import bilstm
from sentiframe.operators import evaluation as ev
from sentiframe.operators.embeddings import zeros
from sentiframe.session import python_tasks

BLOCKS = 16
# The embedding table is broadcast to the tasks up to this size; larger tables
# reach the tasks by a join.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Distinct sequences per scoring group when vectors reach the tasks by a join.
SEQUENCES_PER_GROUP = 20_000
# Training groups per written file: few enough that a file is read by one task.
GROUPS_PER_FILE = 64
UPDATE_SCHEMA = "block int, source long, n long, steps_n long, payload binary"
# Updates of one block that one task adds up at once.
FAN_IN = 64


@dataclass(frozen=True)
class ClassifierConfig:
    maxlen: int
    classes: int
    units: int
    dim: int = 100
    dropout: float = 0.5
    spatial_dropout: float = 0.2
    epochs: int = 50
    batch_size: int = 128
    learning_rate: float = 1e-3
    seed: int = 0
    metrics: tuple[str, ...] = ("loss", "accuracy", "auc")
    ways: int = 4
    steps_per_epoch: int = 117
    steps_per_round: int = 8
    partitions: int | None = None
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @property
    def local_batch(self) -> int:
        """Rows of a mini-batch that one group takes; ``ways`` groups share the batch of the preset."""
        return -(-self.batch_size // self.ways)

    def schedule(self, rows: int) -> tuple[int, int]:
        """Groups and rounds an epoch for this many fit rows."""
        groups = self.partitions or max(1, min(self.ways, rows // self.local_batch), rows // (self.steps_per_epoch * self.local_batch))
        return groups, max(1, round(rows / groups / self.local_batch / self.steps_per_round))

    def measuring_tasks(self, groups: int, cores: int) -> int:
        """Tasks that score an epoch's rows: only cores that ``groups`` leave free, if those keep up with the training.

        Scoring takes about a third of the time of training.
        """
        free = cores - groups
        return free if 3 * free >= groups else cores

    @property
    def shape(self) -> bilstm.Shape:
        return bilstm.Shape(self.dim, self.units, self.classes)

    @classmethod
    def from_preset(cls, preset, **overrides) -> "ClassifierConfig":
        base = dict(
            maxlen=preset.maxlen, classes=preset.depth, units=preset.units, dim=preset.vector_dim,
            dropout=preset.dropout, spatial_dropout=preset.spatial_dropout, epochs=preset.epochs,
            batch_size=preset.batch_size, seed=preset.seed, metrics=tuple(preset.metrics),
        )
        base.update(overrides)
        return cls(**base)


def embedding_matrix(table: DataFrame, dim: int, rows: int) -> np.ndarray:
    """The ``(token_id, vector)`` table as a dense float32 matrix of ``rows`` rows."""
    mat = np.zeros((rows, dim), dtype=np.float32)
    for part in table.select("token_id", "vector").toLocalIterator(prefetchPartitions=True):
        mat[part.token_id] = np.asarray(part.vector, dtype=np.float32)
    return mat


class Embeddings:
    """The frozen embedding table as tasks receive it: a broadcast matrix, or vectors by join."""

    def __init__(self, table: DataFrame, dim: int, max_bytes: int = MAX_BROADCAST_BYTES):
        self.table = table.select("token_id", "vector")
        self.dim = dim
        rows = int(self.table.agg(F.max("token_id")).collect()[0][0] or 0) + 1
        self.broadcast = None
        if rows * dim * 4 <= max_bytes:
            self.broadcast = table.sparkSession.sparkContext.broadcast(embedding_matrix(self.table, dim, rows))

    def vectors_for(self, keyed: DataFrame, key: str) -> DataFrame:
        """``(key, token_id, vector)`` for each distinct id the rows of each key use."""
        # A fresh alias keeps the key apart from the rows' own when both sides are cogrouped.
        needed = keyed.select(F.col(key).alias(key), F.explode(F.array_distinct("seq")).alias("token_id")).distinct()
        return needed.join(self.table, "token_id", "left").select(
            key, "token_id", F.coalesce("vector", zeros(self.dim)).alias("vector")
        )


def _local_lookup(vecs: pd.DataFrame, dim: int):
    """A lookup from id arrays to vectors over the rows of one cogrouped vector table."""
    ids = vecs["token_id"].to_numpy(dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    if len(ids):
        mat = np.stack([np.asarray(v, dtype=np.float32) for v in vecs["vector"].to_numpy()])[order]
    else:
        mat = np.zeros((0, dim), dtype=np.float32)
    return lambda q: mat[np.searchsorted(ids, q)]


def _ids(pdf: pd.DataFrame, maxlen: int) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, maxlen), dtype=np.int64)
    return np.stack([np.asarray(s, dtype=np.int64) for s in pdf["seq"].to_numpy()])


def _local_update(pdf: pd.DataFrame, embed, state: dict, cfg: ClassifierConfig, epoch: int, part: int) -> pd.DataFrame:
    """Shuffled mini-batches over one group's rows of a round, as summable blocks."""
    pdf = pdf.sort_values("row_id", kind="stable")
    shape = cfg.shape
    ids = _ids(pdf, cfg.maxlen)
    y = np.eye(cfg.classes, dtype=np.float32)[pdf["label"].to_numpy().astype(int)]
    vec, m, v, t = state["vec"].copy(), state["m"].copy(), state["v"].copy(), int(state["t"])
    rng = np.random.default_rng([cfg.seed, epoch, part])
    opt = bilstm.Adam(lr=cfg.learning_rate)
    order = rng.permutation(len(pdf))
    for idx in np.array_split(order, -(-len(order) // cfg.local_batch)):
        params = {k: a.astype(np.float32) for k, a in bilstm.unflatten(vec, shape).items()}
        probs, cache = bilstm.forward(params, embed(ids[idx]), True, rng, cfg.spatial_dropout, cfg.dropout)
        g = bilstm.flatten(bilstm.backward(params, cache, probs, y[idx])).astype(np.float64)
        t = opt.step(vec, g, m, v, t)
    n = len(pdf)
    full = np.concatenate([vec, m, v]) * n
    return pd.DataFrame({
        "block": np.arange(BLOCKS, dtype=np.int32),
        "source": np.full(BLOCKS, part, dtype=np.int64),
        "n": np.full(BLOCKS, n, dtype=np.int64),
        "steps_n": np.full(BLOCKS, t * n, dtype=np.int64),
        "payload": [b.tobytes() for b in np.array_split(full, BLOCKS)],
    })


def _groups(batches):
    """Training groups of a task whose rows are sorted by group; one group is held at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for part, rows in batch.groupby("part", sort=False):
            if held and held[0]["part"].iloc[0] != part:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def _train_broadcast(state_bc, emb_bc, cfg: ClassifierConfig, epoch: int):
    def run(batches):
        state, mat = state_bc.value, emb_bc.value
        total = None
        for rows in _groups(batches):
            update = _local_update(rows, lambda q: mat[q], state, cfg, epoch, int(rows["part"].iloc[0]))
            total = update if total is None else _added(total, update)
        if total is not None:
            yield total

    return run


def _added(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Sum of two updates, block by block."""
    payload = [(np.frombuffer(x) + np.frombuffer(y)).tobytes() for x, y in zip(a["payload"], b["payload"])]
    return a.assign(n=a["n"] + b["n"], steps_n=a["steps_n"] + b["steps_n"], payload=payload)


def _train_joined(state_bc, cfg: ClassifierConfig, epoch: int):
    def run(rows: pd.DataFrame, vecs: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0:
            return pd.DataFrame({"block": [], "source": [], "n": [], "steps_n": [], "payload": []})
        part = int(rows["part"].iloc[0])
        return _local_update(rows, _local_lookup(vecs, cfg.dim), state_bc.value, cfg, epoch, part)

    return run


def _sum_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(pdf["payload"].iloc[0]) // 8)
    for p in pdf["payload"]:
        total += np.frombuffer(p)
    return pd.DataFrame({
        "block": [int(pdf["block"].iloc[0])], "source": [int(pdf["source"].iloc[0]) // FAN_IN], "n": [int(pdf["n"].sum())],
        "steps_n": [int(pdf["steps_n"].sum())], "payload": [total.tobytes()],
    })


def summed(updates: DataFrame, sources: int) -> DataFrame:
    """One update: the sum of those of all ``sources``, ``FAN_IN`` at a time."""
    while True:
        updates = updates.groupBy("block", F.floor(F.col("source") / FAN_IN)).applyInPandas(_sum_blocks, UPDATE_SCHEMA)
        if sources <= FAN_IN:
            return updates
        sources = -(-sources // FAN_IN)


def averaged(total: DataFrame) -> dict:
    """Weights, moments and number of steps of one update, which holds their sums over ``n`` rows."""
    rows = sorted(total.collect(), key=lambda r: r.block)
    full = np.concatenate([np.frombuffer(r.payload, dtype=np.float64) for r in rows]) / rows[0].n
    vec, m, v = np.split(full, 3)
    return {"vec": vec, "m": m, "v": v, "t": round(rows[0].steps_n / rows[0].n)}


def _probs(params: dict, embed, ids: np.ndarray, classes: int) -> np.ndarray:
    parts = [bilstm.forward(params, embed(ids[s:s + 256]), gradients=False)[0] for s in range(0, len(ids), 256)]
    return np.concatenate(parts) if parts else np.zeros((0, classes))


def _score_broadcast(weights_bc, emb_bc, cfg: ClassifierConfig, keep: tuple[str, ...]):
    def run(batches):
        params = bilstm.unflatten(weights_bc.value, cfg.shape)
        mat = emb_bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out = pdf[list(keep)].copy()
            out["probs"] = list(_probs(params, lambda q: mat[q].astype(weights_bc.value.dtype), _ids(pdf, cfg.maxlen), cfg.classes))
            yield out

    return run


def _score_joined(weights_bc, cfg: ClassifierConfig):
    def run(seqs: pd.DataFrame, vecs: pd.DataFrame) -> pd.DataFrame:
        if len(seqs) == 0:
            return pd.DataFrame({"seq": [], "probs": []})
        params = bilstm.unflatten(weights_bc.value, cfg.shape)
        lookup = _local_lookup(vecs, cfg.dim)
        probs = _probs(params, lambda q: lookup(q).astype(weights_bc.value.dtype), _ids(seqs, cfg.maxlen), cfg.classes)
        return pd.DataFrame({"seq": seqs["seq"].to_numpy(), "probs": list(probs)})

    return run


def score(weights, emb: Embeddings, rows: DataFrame, cfg: ClassifierConfig, keep: tuple[str, ...]) -> DataFrame:
    """Class probabilities of ``rows`` (which carry ``seq``), dropout off.

    ``weights`` is the parameter vector or a broadcast of it; scores are computed in its precision.  With vectors by
    join, each distinct sequence is scored once and the scores are joined back.
    """
    spark = rows.sparkSession
    python_tasks(spark)
    wb = spark.sparkContext.broadcast(weights) if isinstance(weights, np.ndarray) else weights
    if emb.broadcast is not None:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in keep)
        schema = f"{fields}, probs array<double>"
        return rows.select(*keep, "seq").mapInPandas(_score_broadcast(wb, emb.broadcast, cfg, keep), schema)
    groups = max(1, -(-rows.count() // SEQUENCES_PER_GROUP))
    seqs = rows.select("seq").distinct().withColumn("_g", F.pmod(F.xxhash64("seq"), F.lit(groups)))
    vecs = emb.vectors_for(seqs, "_g")
    schema = f"seq {rows.schema['seq'].dataType.simpleString()}, probs array<double>"
    probs = seqs.groupBy("_g").cogroup(vecs.groupBy("_g")).applyInPandas(_score_joined(wb, cfg), schema)
    return rows.select(*keep, "seq").join(probs, "seq").select(*keep, "probs")


class TrainingJob:
    """One training run with its folder: rows, checkpoints, history and the saved model."""

    def __init__(self, spark: SparkSession, folder: str, cfg: ClassifierConfig):
        self.spark, self.folder, self.cfg = spark, folder.rstrip("/"), cfg

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _last_checkpoint(self) -> int:
        """The last epoch whose metrics are written; its checkpoint was written before them."""
        try:
            done = self.spark.read.schema("epoch int").parquet(self._path("history"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return 0
            raise
        return int(done.agg(F.max("epoch")).collect()[0][0] or 0)

    def _load_state(self, epoch: int) -> dict:
        return averaged(self.spark.read.schema(UPDATE_SCHEMA).parquet(self._path(f"checkpoints/epoch={epoch:05d}")))

    def fit(self, prepared: DataFrame, embeddings: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Train on the 'fit' rows, measuring 'fit' (as train) and 'validation' rows each epoch.

        Returns the history ``(epoch, split, metric, value)``.  ``stop_after``
        ends the run early after that many epochs, as a stop would; calling
        ``fit`` again resumes from the last checkpoint.
        """
        spark, cfg = self.spark, self.cfg
        python_tasks(spark)
        fit_path, eval_path = self._path("rows/fit"), self._path("rows/eval")
        if self._last_checkpoint() == 0:
            fit = prepared.where(F.col("split") == "fit").select("row_id", "label", "seq")
            groups, rounds = cfg.schedule(fit.count())
            tasks = max(-(-groups // GROUPS_PER_FILE), min(groups, spark.sparkContext.defaultParallelism))
            # Parts are numbered round by round, and each round's rows are in files of their own.
            turn = F.pmod(F.xxhash64("row_id"), F.lit(rounds)).cast("int")
            keyed = fit.withColumn("round", turn).withColumn("part", F.col("round") * groups + F.pmod(F.hash("row_id"), F.lit(groups)))
            dealt = keyed.repartitionById(tasks, F.pmod(F.col("part") % groups, F.lit(tasks)).cast("int")).sortWithinPartitions("round", "part")
            dealt.write.mode("overwrite").partitionBy("round").parquet(fit_path)
            ev_rows = prepared.where(F.col("split").isin("fit", "validation")).select(
                "row_id", F.when(F.col("split") == "fit", "train").otherwise(F.lit("validation")).alias("split"), "label", "seq"
            )
            measuring = cfg.measuring_tasks(groups, spark.sparkContext.defaultParallelism)
            ev_rows.repartition(measuring, "row_id").write.mode("overwrite").parquet(eval_path)
        fit_rows, eval_rows = spark.read.parquet(fit_path), spark.read.parquet(eval_path)
        groups, rounds = cfg.schedule(fit_rows.count())
        emb = Embeddings(embeddings, cfg.dim, cfg.max_broadcast_bytes)
        if emb.broadcast is None:
            vectors = emb.vectors_for(fit_rows, "part").withColumn("round", F.floor(F.col("part") / groups).cast("int"))
            vectors.write.mode("overwrite").partitionBy("round").parquet(self._path("rows/fit_vectors"))
            fit_vectors = spark.read.parquet(self._path("rows/fit_vectors"))
        start = self._last_checkpoint()
        if start == 0:
            vec = bilstm.flatten(bilstm.init_params(cfg.shape, cfg.seed))
            state = {"vec": vec, "m": np.zeros_like(vec), "v": np.zeros_like(vec), "t": 0}
        else:
            state = self._load_state(start)
        last = cfg.epochs if stop_after is None else min(cfg.epochs, start + stop_after)
        state_bc = spark.sparkContext.broadcast(state)
        # An epoch is measured while the next one trains.
        measuring, measured = ThreadPoolExecutor(1), None
        for epoch in range(start + 1, last + 1):
            turns = np.random.default_rng([cfg.seed, epoch]).permutation(rounds).tolist()
            for turn in turns:
                rows = fit_rows.where(F.col("round") == turn)
                if emb.broadcast is not None:
                    updates = rows.mapInPandas(_train_broadcast(state_bc, emb.broadcast, cfg, epoch), UPDATE_SCHEMA)
                else:
                    grouped = rows.groupBy("part").cogroup(fit_vectors.where(F.col("round") == turn).groupBy("part"))
                    updates = grouped.applyInPandas(_train_joined(state_bc, cfg, epoch), UPDATE_SCHEMA)
                updates = updates.withColumn("source", F.col("source") - turn * groups)
                total = summed(updates, groups)
                if turn == turns[-1]:
                    total.write.mode("overwrite").parquet(self._path(f"checkpoints/epoch={epoch:05d}"))
                    state = self._load_state(epoch)
                else:
                    state = averaged(total)
                state_bc.unpersist()
                state_bc = spark.sparkContext.broadcast(state)
            if measured is not None:
                measured.result()
            measured = measuring.submit(self._measure, epoch, state["vec"], emb, eval_rows)
        state_bc.unpersist()
        measuring.shutdown()
        if measured is not None:
            measured.result()
        if emb.broadcast is not None:
            emb.broadcast.unpersist()
        return self.history()

    def _measure(self, epoch: int, weights: np.ndarray, emb: Embeddings, rows: DataFrame) -> None:
        """Score ``rows`` with an epoch's weights and write its metrics, which completes the epoch."""
        weights_bc = self.spark.sparkContext.broadcast(weights.astype(np.float32))
        scored = ev.scored(score(weights_bc, emb, rows, self.cfg, ("split", "label")))
        hist = ev.training_metrics(scored, "split", self.cfg.metrics).select(F.lit(epoch).alias("epoch"), "split", "metric", "value")
        hist.write.mode("overwrite").parquet(self._path(f"history/epoch={epoch:05d}"))
        weights_bc.unpersist()

    def history(self) -> DataFrame:
        h = self.spark.read.parquet(self._path("history"))
        return h.select(F.col("epoch").cast("int"), "split", "metric", "value")

    def weights(self, epoch: int | None = None) -> np.ndarray:
        return self._load_state(epoch or self._last_checkpoint())["vec"]


def save_model(spark: SparkSession, path: str, cfg: ClassifierConfig, weights: np.ndarray, vocab: DataFrame, embeddings: DataFrame) -> str:
    """Persist the classifier: config, weights, vocabulary and embedding table as tables."""
    path = path.rstrip("/")
    spark.createDataFrame([(json.dumps(asdict(cfg)),)], "config string").write.mode("overwrite").parquet(f"{path}/config")
    pdf = pd.DataFrame({"block": np.arange(BLOCKS, dtype=np.int32), "payload": [b.tobytes() for b in np.array_split(weights, BLOCKS)]})
    spark.createDataFrame(pdf).write.mode("overwrite").parquet(f"{path}/weights")
    vocab.select("token", "token_id").write.mode("overwrite").parquet(f"{path}/vocab")
    embeddings.select("token_id", "vector").write.mode("overwrite").parquet(f"{path}/embeddings")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/_committed")
    return path


@dataclass
class SavedModel:
    cfg: ClassifierConfig
    weights: np.ndarray
    vocab: DataFrame
    embeddings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModel":
        path = path.rstrip("/")
        spark.read.parquet(f"{path}/_committed")
        raw = json.loads(spark.read.parquet(f"{path}/config").collect()[0].config)
        raw["metrics"] = tuple(raw["metrics"])
        cfg = ClassifierConfig(**raw)
        rows = spark.read.parquet(f"{path}/weights").orderBy("block").collect()
        weights = np.concatenate([np.frombuffer(r.payload, dtype=np.float64) for r in rows])
        return cls(cfg, weights, spark.read.parquet(f"{path}/vocab"), spark.read.parquet(f"{path}/embeddings"))

    def _embedding_source(self) -> Embeddings:
        """The embedding table as tasks receive it, built once per loaded model and reused."""
        if getattr(self, "_emb", None) is None:
            self._emb = Embeddings(self.embeddings, self.cfg.dim, self.cfg.max_broadcast_bytes)
        return self._emb

    def predict(self, rows: DataFrame, keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
        """``keep`` columns with ``probs`` and ``prediction``; ``rows`` carry ``seq``."""
        spark = rows.sparkSession
        if getattr(self, "_w_bc", None) is None:
            self._w_bc = spark.sparkContext.broadcast(self.weights)
        scored = score(self._w_bc, self._embedding_source(), rows, self.cfg, keep)
        return scored.withColumn("prediction", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))
