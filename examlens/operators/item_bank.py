"""One difficulty scale for the questions of all exams.

A student's chance of full points on a question depends on the student's ability less the
question's difficulty (a Rasch model, with a standard normal prior on both). Exams that share
questions, or whose students do, thereby become comparable.

Ability depends only on which questions a student answered and how many were fully right. So the
students of an exam are first counted by these two, which leaves at most one row per possible score where all
answered the same questions. These rows are packed into blocks: a bit per row and question says which
were answered. The fit then alternates between abilities and difficulties; each round reads every block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.parsing import is_graded, parse_points
from examlens.model import ExamTables
from examlens.operators import history, normalise
from examlens.operators.normalise import cell
from examlens.session import checkpoint_dir, saved

ABILITY_ROUNDS = 20
REMEMBERED = 6
# A block holds about so many rows of one exam, and is worked on in parts of so many numbers.
BLOCK_ROWS = 4000
PART_NUMBERS = 1_000_000


def observed_answers(t: ExamTables) -> DataFrame:
    """Per person (student of an export), the questions with points on the last row, and which have full points."""
    maxima = t.questions.where("max_points > 0").groupBy("export_id").agg(
        F.map_from_entries(F.collect_list(F.struct("question_id", "max_points"))).alias("maxima"))
    rows = normalise.sittings(normalise.rows_with_layout(t.export_rows, t.valid_layout.join(maxima, "export_id")), keep=["maxima"])

    def answer(q: Column) -> Column:
        points = F.when(is_graded(cell(q["p_graded"])), parse_points(cell(q["p_points"])))
        return F.struct(q["question_id"].alias("question_id"),
                        (points >= F.try_element_at("maxima", q["question_id"])).alias("full"))

    answered = F.filter(F.transform("questions", answer), lambda a: a["full"].isNotNull())
    return rows.groupBy("export_id", "student_id").agg(F.max_by(answered, "row_no").alias("answers")).where(F.size("answers") > 0)


def _damped(step: Column) -> Column:
    """A Newton step, shortened so that it can't overshoot on a logistic curve; small steps stay as they are."""
    return F.signum(step) * F.log1p(F.abs(step))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with their distinct questions and, per row, a bit for each of these."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows = batch.column("rows")[i].values
            ids = rows.field("ids")
            found = ids.flatten().dictionary_encode()
            answered = np.zeros((len(ids), len(found.dictionary)), bool)
            answered[np.repeat(np.arange(len(ids)), ids.value_lengths()), found.indices] = True
            yield pa.RecordBatch.from_pydict({
                "block": batch.column("block").slice(i, 1), "questions": [found.dictionary.to_pylist()],
                "answered": [np.packbits(answered, axis=1).tobytes()],
                "n_right": [rows.field("n_right").to_pylist()], "n_persons": [rows.field("n_persons").to_pylist()]})


def answer_blocks(persons: DataFrame) -> DataFrame:
    """Persons counted by exam, answered questions and full scores, in blocks of bounded size."""
    n_right = F.size(F.filter("answers", lambda a: a["full"])).cast("long")
    counted = saved(persons.groupBy("export_id", F.col("answers.question_id").alias("ids"), n_right.alias("n_right"))
                    .agg(F.count("*").alias("n_persons")), "answer-counts")
    n_blocks = counted.groupBy("export_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks"))
    part = F.pmod(F.xxhash64("ids", "n_right"), "n_blocks")
    blocks = counted.join(n_blocks, "export_id").groupBy(F.concat_ws("/", "export_id", part).alias("block")).agg(
        F.collect_list(F.struct("ids", "n_right", "n_persons")).alias("rows"))
    return saved(blocks.mapInArrow(_pack, "block string, questions array<string>, answered binary, "
                                          "n_right array<long>, n_persons array<long>"), "answer-blocks")


def _chances(answered: np.ndarray, difficulty: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The chances of full points under the likeliest abilities, given the full scores on questions of known difficulty."""
    ability = np.zeros(len(n_right))
    for _ in range(ABILITY_ROUNDS):
        chance = answered / (1 + np.exp(difficulty - ability[:, None]))
        step = (n_right - chance.sum(1) - ability) / (1 + (chance * (1 - chance)).sum(1))
        ability += np.sign(step) * np.log1p(np.abs(step))
        if np.abs(step).max() < 1e-12:
            break
    return answered / (1 + np.exp(difficulty - ability[:, None]))


def _expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per question of each block, the full scores to expect and how fast they change with its difficulty."""
    for batch in batches:
        for row in batch.to_pylist():
            known = dict(zip(row["ids"], row["difficulties"]))
            difficulty = np.array([known[q] for q in row["questions"]])
            n_right, n_persons = np.array(row["n_right"]), np.array(row["n_persons"])
            bits = np.frombuffer(row["answered"], np.uint8).reshape(len(n_right), -1)
            sums, size = np.zeros((2, len(difficulty))), max(1, PART_NUMBERS // len(difficulty))
            for at in range(0, len(n_right), size):
                part = slice(at, at + size)
                answered = np.unpackbits(bits[part], axis=1, count=len(difficulty))
                chance = _chances(answered, difficulty, n_right[part])
                sums += n_persons[part] @ chance, n_persons[part] @ (chance * (1 - chance))
            yield pa.RecordBatch.from_pydict({"question_id": row["questions"], "expected": sums[0], "slope": sums[1]})


def _difficulty_steps(bank: DataFrame, blocks: DataFrame) -> DataFrame:
    """``bank`` with each question's Newton step and its weight, given the abilities that its difficulties imply."""
    known = (blocks.select("block", F.explode("questions").alias("question_id")).join(bank.select("question_id", "difficulty"), "question_id")
             .groupBy("block").agg(F.collect_list(F.struct("question_id", "difficulty")).alias("known"))
             .select("block", F.col("known.question_id").alias("ids"), F.col("known.difficulty").alias("difficulties")))
    sums = (blocks.join(known, "block").mapInArrow(_expected, "question_id string, expected double, slope double")
            .groupBy("question_id").agg(F.sum("expected").alias("expected"), (1 + F.sum("slope")).alias("weight")))
    step = _damped((F.col("expected") - F.col("n_full") - F.col("difficulty")) / F.col("weight"))
    return bank.join(sums, "question_id").withColumn("step", step).drop("expected")


def _mixing(products: np.ndarray) -> np.ndarray:
    """Weights, summing to 1, under which remembered steps cancel best, given their inner products."""
    size = np.sqrt(np.diag(products))
    scaled = products / np.outer(size, size) + 1e-10 * np.eye(len(size))
    weights = np.linalg.solve(scaled, 1 / size) / size
    return weights / weights.sum()


def calibrate_item_bank(t: ExamTables, tolerance: float = 1e-6, most_rounds: int = 200) -> DataFrame:
    """Difficulty of every question on one scale, with its exams, answers and full scores.

    Uses the current export of every exam and each student's last row; an answer counts if it is
    graded, has points and its question has a maximum above 0.  ``difficulty`` is exp(b) of the b
    that, with the abilities t, maximises sum(x * (t - b) - ln(1 + exp(t - b))) less half the sum of
    all squares.  Rounds end when no b would move by more than ``tolerance``.

    Plain alternation creeps where exams share few questions.  Each round therefore mixes the last
    ``REMEMBERED`` ones (Anderson acceleration); only their inner products reach the driver.
    """
    checkpoint_dir(t.exports.sparkSession)
    persons = saved(observed_answers(history.current_tables(t)), "observed-answers")
    blocks = answer_blocks(persons)

    per_exam = persons.select("export_id", F.inline("answers")).groupBy("question_id", "export_id").agg(
        F.count("*").alias("n_answers"), F.count_if("full").alias("n_full"))
    bank = per_exam.groupBy("question_id").agg(
        F.count("*").alias("n_exams"), F.sum("n_answers").alias("n_answers"), F.sum("n_full").alias("n_full"))
    start = F.log((F.col("n_answers") - F.col("n_full") + 1) / (F.col("n_full") + 1))
    no_memory = F.array().cast("array<struct<step:double,reached:double>>")
    bank = bank.withColumn("difficulty", start).withColumn("memory", no_memory).checkpoint()

    best, kept = None, 0
    for _ in range(most_rounds):
        newest = F.struct("step", (F.col("difficulty") + F.col("step")).alias("reached"))
        bank = _difficulty_steps(bank, blocks).withColumn(
            "memory", F.slice(F.concat(F.array(newest), "memory"), 1, REMEMBERED)).checkpoint()
        kept = min(kept + 1, REMEMBERED)
        pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
        found = bank.agg(F.max(F.abs("step")), *(
            F.sum(F.col("weight") * F.col("memory")[i]["step"] * F.col("memory")[j]["step"]) for i, j in pairs)).head()
        if found[0] is None or found[0] <= tolerance:
            return bank.select("question_id", "n_exams", "n_answers", "n_full", F.exp("difficulty").alias("difficulty"))
        products = np.zeros((kept, kept))
        for (i, j), value in zip(pairs, found[1:]):
            products[i, j] = products[j, i] = value
        if best is not None and products[0, 0] > 4 * best:  # mixing led astray: go on from here without memory
            kept, products = 1, products[:1, :1]
        best = min(products[0, 0], best or products[0, 0])
        mixed = sum(float(w) * F.col("memory")[i]["reached"] for i, w in enumerate(_mixing(products)))
        bank = bank.withColumn("difficulty", mixed).withColumn("memory", F.slice("memory", 1, kept)).drop("step", "weight")
    raise RuntimeError(f"difficulties still moved by {found[0]} after {most_rounds} rounds")
