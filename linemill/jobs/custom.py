"""Run user-defined map, reduce and partition logic as a single job, from text files to sorted text output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import words
from linemill.jobs.datasets import write_bucketed
from linemill.operators.custom import MapLogic, ReduceLogic, flat_map, reduce_groups
from linemill.sources.text import read_lines


@dataclass(frozen=True)
class CustomJob:
    """A MapReduce job. ``mapper`` maps ``(file_path, line)`` rows to the ``mapped`` schema, and ``reducer`` aggregates
    them by ``keys`` into the ``reduced`` schema. Both accept any form supported by ``operators.custom``.
    ``rule`` assigns each result row to an output bucket, from 0 to ``n_outputs - 1``.
    """

    mapper: MapLogic
    mapped: str
    keys: Sequence[str]
    reducer: ReduceLogic
    reduced: str
    rule: Column
    n_outputs: int

    def run(self, spark: SparkSession, source: str, output: str) -> None:
        """Write tab-separated keys and values, sorted by key, to ``bucket=<n>`` partitions in a new ``output`` folder.

        An error in the user's logic or an out-of-range bucket fails the job and leaves no output.
        """
        mapped_df = flat_map(read_lines(spark, source), self.mapper, self.mapped)
        reduced_df = reduce_groups(mapped_df, self.keys, self.reducer, self.reduced)
        write_bucketed(reduced_df, output, self.rule, self.n_outputs, self.keys, "text")


def anagram_job(n_outputs: int = 5) -> CustomJob:
    """Build a job that counts occurrences and distinct words per anagram key (sorted code points), split by length."""

    def key_by_sorted_letters(word: Column) -> Column:
        return F.struct(F.array_join(F.sort_array(F.split(word, "")), ""), word)

    return CustomJob(
        mapper=F.transform(words("line"), key_by_sorted_letters),
        mapped="letters string, word string",
        keys=["letters"],
        reducer=[F.count("*"), F.count_distinct("word")],
        reduced="cnt bigint, n_words bigint",
        rule=F.length("letters") % n_outputs,
        n_outputs=n_outputs,
    )
