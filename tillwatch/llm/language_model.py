"""Score texts with a neural language model trained on the corpus itself.

Tokens are words with A-Z lowercased, plus one end-of-text token per text. The network (see `log_bilinear`) predicts
the most frequent tokens individually and all others by suffix class, a hash of their last two bytes. A class's
probability is split among its tokens with add-one smoothing, reserving one count for unseen tokens. This keeps the
network small while normalising the model over the full vocabulary, which may be far too large for a single machine.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.log_bilinear import LogBilinear, Trainer
from tillwatch.llm.support.arrays import (
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
    to_lists,
    to_struct,
)
from tillwatch.llm.support.words import Words
from tillwatch.llm.support.workers import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_slices,
    sum_over_partitions,
)
from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import scratch, written

_END_KEY = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        context, dimensions: Context window size in tokens, and embedding size.
        predicted_tokens, context_tokens: Number of most frequent tokens with their own output and input ids.
        ending_classes: Number of suffix classes that represent the remaining tokens.
        rounds: Number of rounds the documents are split across. In each round, every task trains on its own
            partition and the resulting weights are averaged. Training makes a single pass over the tokens.
        broadcast_tokens: Maximum number of token counts to broadcast. The rest are looked up with a join.
    """

    context: int = 3
    dimensions: int = 16
    predicted_tokens: int = 256
    context_tokens: int = 4096
    ending_classes: int = 256
    noise_samples: int = 16
    learning_rate: float = 0.1
    rounds: int = 2
    broadcast_tokens: int = 2**19
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens sorted by key, with their counts and frequency ranks.

    Attributes:
        masses: For each network output, the sum of the add-one smoothed counts of the tokens it represents.
        total, distinct: Total and distinct number of training tokens, including rare ones.
        rare_count: Tokens with a count at or below this threshold are excluded.
    """

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int
    rare_count: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has the `key`, `ending` and `count` of every training token."""

    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear
    recipe: TrainingConfig


def train_language_model(
    docs: DataFrame, recipe: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train on each row's full `text`. Null text is treated as empty, and duplicate rows all count.

    Token counts are exact. The network's weights depend on how the rows are partitioned.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    partial_counts = map_batches(
        docs.select("text"),
        partial(_count, recipe=recipe),
        "key long, ending int, count long",
    )
    counts = written(
        partial_counts.groupBy("key").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    lexicon = _build_lexicon(counts, recipe)
    n_symbols = recipe.ending_classes + recipe.context_tokens + 1
    noise = lexicon.masses / lexicon.masses.sum()
    network = LogBilinear.untrained(
        n_symbols, noise, recipe.context, recipe.dimensions, recipe.seed
    )
    for round_number in range(recipe.rounds):
        round_docs = docs.filter(
            pmod(xxhash64("doc_id"), lit(recipe.rounds)) == round_number
        ).select("text")
        model_bc = sc.broadcast((lexicon, network, recipe))
        sums = sum_over_partitions(
            round_docs,
            partial(_train_partition, shared=model_bc, round_number=round_number),
        )
        model_bc.unpersist()
        if sums:
            means = {
                name: (sums[name] / sums["examples"]).reshape(old.shape)
                for name, old in network.weights.items()
            }
            network = replace(
                network,
                weights={name: mean.astype(np.float32) for name, mean in means.items()},
            )
    return LanguageModel(counts, lexicon, network, recipe)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

    `score` is the model's log10 probability of the full `text`, `base_score` is the add-one smoothed unigram baseline,
    and `n_known` is the number of tokens seen in training (0 if there was no training text). Null or empty text is
    scored as a single end-of-text token. Rows with null or duplicate ids are preserved; other columns are ignored.
    """
    lexicon = model.lexicon
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (lexicon, model.network, model.recipe)
    )
    schema = "n_tokens long, n_listed long, log_counts double, log_shares double, unlisted array<long>"
    sums = docs.select(
        "doc_id",
        apply_text_udf(
            lambda texts: _score_batch(texts, *model_bc.value), schema, "text"
        ).alias("sums"),
    )
    rare_tokens = model.counts.filter(col("count") <= lexicon.rare_count).select(
        "key", "count"
    )
    with scratch(docs.sparkSession) as materialize:
        sums = materialize(
            sums.select(monotonically_increasing_id().alias("row"), "doc_id", "sums.*")
        )
        matches = salted_join(
            sums.select("row", explode("unlisted").alias("key")), rare_tokens, "key"
        )
        matches = matches.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log")
        )
        log_counts = col("log_counts") + zeroifnull("log")
        scored = sums.join(matches, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + zeroifnull("n_rare")).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * np.log10(lexicon.total + lexicon.distinct + 1.0)
            ).alias("base_score"),
            (log_counts + col("log_shares")).alias("score"),
        )
        return written(scored)


class _TokenBatch:
    """A batch of tokenized texts: a ragged array of `codes` indexing the distinct tokens' `keys` and `endings`."""

    def __init__(self, texts: pa.Array, recipe: TrainingConfig):
        words = Words(texts)
        self.codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.keys = np.append(words.vocabulary_hashes.view(np.int64), _END_KEY)
        data, bounds = from_binary(pa.array(words.vocabulary, pa.large_binary()))
        suffixes = (
            data[np.maximum(bounds[1:] - 2, bounds[:-1])].astype(np.uint64) << 8
            | data[bounds[1:] - 1]
        )
        self.endings = np.append(
            (mix64(suffixes) % recipe.ending_classes).astype(np.int32), np.int32(0)
        )

    def look_up(
        self, lexicon: Lexicon, recipe: TrainingConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's count (0 if not in the lexicon), context symbol ids and output id."""
        indices = np.searchsorted(lexicon.keys, self.keys)
        matched = np.flatnonzero(indices < len(lexicon.keys))
        matched = matched[lexicon.keys[indices[matched]] == self.keys[matched]]
        counts = np.zeros(len(self.keys), np.int64)
        ranks = np.full(len(self.keys), 2**40)
        counts[matched], ranks[matched] = (
            lexicon.counts[indices[matched]],
            lexicon.ranks[indices[matched]],
        )
        symbols, outputs = (
            np.where(ranks < vocab_size, recipe.ending_classes + ranks, self.endings)[
                self.codes
            ]
            for vocab_size in (recipe.context_tokens, recipe.predicted_tokens)
        )
        contexts = np.empty((len(symbols), recipe.context), np.int64)
        for lag in range(1, recipe.context + 1):
            contexts[lag:, lag - 1] = symbols[:-lag]
            pad_indices = concat_ranges(
                self.bounds[:-1], np.minimum(np.diff(self.bounds), lag)
            )
            contexts[pad_indices, lag - 1] = (
                recipe.ending_classes + recipe.context_tokens
            )
        return counts[self.codes], contexts, outputs


def _count(batches: Batches, recipe: TrainingConfig) -> Batches:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            tokens = _TokenBatch(batch["text"][rows], recipe)
            yield pa.record_batch(
                {
                    "key": tokens.keys,
                    "ending": tokens.endings,
                    "count": np.bincount(tokens.codes),
                }
            )


def _build_lexicon(counts: DataFrame, recipe: TrainingConfig) -> Lexicon:
    """Collect the frequent tokens that fit the broadcast limit. N tokens have fewer than sqrt(2N) distinct counts."""
    freqs, n_distinct = (
        column.to_numpy()
        for column in counts.groupBy("count").agg(count("*")).toArrow().columns
    )
    descending = np.argsort(-freqs)
    rare_count = int(
        freqs[descending][
            np.cumsum(n_distinct[descending]) > recipe.broadcast_tokens
        ].max(initial=0)
    )
    frequent = counts.filter(col("count") > rare_count).toArrow().sort_by("key")
    keys, endings, token_counts = (
        frequent[name].to_numpy() for name in ("key", "ending", "count")
    )
    by_count = np.argsort(-token_counts, kind="stable")

    masses = np.ones(recipe.ending_classes)
    top_tokens = by_count[: recipe.predicted_tokens]
    for ending, mass in counts.groupBy("ending").agg(F.sum(col("count") + 1)).collect():
        masses[ending] += mass
    np.subtract.at(masses, endings[top_tokens], token_counts[top_tokens] + 1)
    masses = np.append(masses, token_counts[top_tokens] + 1)
    return Lexicon(
        keys,
        token_counts,
        np.argsort(by_count),
        masses,
        int(freqs @ n_distinct),
        int(n_distinct.sum()),
        rare_count,
    )


def _train_partition(
    batches: Batches, shared: Broadcast, round_number: int
) -> dict[str, np.ndarray]:
    """Train on one partition and return its weights scaled by the number of `examples`, for weighted averaging."""
    lexicon, network, recipe = shared.value
    seed = [recipe.seed, round_number, TaskContext.get().partitionId()]
    trainer = Trainer(network, recipe.noise_samples, recipe.learning_rate, seed)
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            _, contexts, outputs = _TokenBatch(batch["text"][rows], recipe).look_up(
                lexicon, recipe
            )
            trainer.learn(contexts, outputs)
    weights = {**trainer.model.weights, "examples": np.ones(1)}
    return {
        name: values.astype(np.float64) * trainer.examples
        for name, values in weights.items()
        if trainer.examples
    }


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, network: LogBilinear, recipe: TrainingConfig
) -> pa.StructArray:
    """Compute partial scores per text, where P(token) = (count + 1) * P(output | context) / mass(output)."""
    tokens = _TokenBatch(texts, recipe)
    counts, contexts, outputs = tokens.look_up(lexicon, recipe)
    log_shares = (
        network.log_probabilities(contexts, outputs) / np.log(10)
        - np.log10(lexicon.masses)[outputs]
    )
    unmatched = np.flatnonzero(counts == 0)
    return to_struct(
        n_tokens=np.diff(tokens.bounds),
        n_listed=row_sums(counts > 0, tokens.bounds),
        log_counts=row_sums(np.log10(counts + 1), tokens.bounds),
        log_shares=row_sums(log_shares, tokens.bounds),
        unlisted=to_lists(
            tokens.keys[tokens.codes[unmatched]],
            np.searchsorted(unmatched, tokens.bounds),
        ),
    )
