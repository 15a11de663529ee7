"""Exact and approximate reports on the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.plans import estimates, reports
from puzzleshelf.plans.specs import SUDOKU_PUZZLES
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_base_tables, read_table, write_table


def solver_top_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent constraints among the sudokus solved by each host."""
    return reports.top_constraints_per_solver(read_base_tables(spark, data_dir))


def constraint_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for pairs of constraints."""
    return reports.compute_constraint_pair_stats(
        read_table(spark, data_dir, "puzzle_subtype")
    )


def constraint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constraint's share and rank among sudokus by year."""
    return reports.rank_constraints_by_year(read_base_tables(spark, data_dir))


def setter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each setter's listed puzzles."""
    return reports.profile_setters(read_base_tables(spark, data_dir))


def solver_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, puzzles and running time by host and month."""
    return reports.summarise_solvers_by_month(read_base_tables(spark, data_dir))


def gas_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each collection's GAS number sequence."""
    return reports.find_series_gaps(read_table(spark, data_dir, "puzzle"))


def gas_solve_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between GAS puzzles and their videos, by month."""
    return reports.compute_solve_lag_by_month(read_base_tables(spark, data_dir))


def video_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each puzzle's start and end offsets within its video."""
    return reports.build_video_chapters(read_base_tables(spark, data_dir))


def approx_facet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct setter and video counts per constraint from stored sketches."""
    sketches_df = estimates.yearly_sketches(read_base_tables(spark, data_dir))
    stored_df = write_table(
        sketches_df, new_folder(spark, "sketches"), "yearly_sketches"
    )
    return estimates.estimate_sizes_from_sketches(stored_df)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate video length quantiles per constraint, as a proxy for difficulty."""
    return estimates.estimate_length_quantiles(read_base_tables(spark, data_dir))


def approx_top_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most credited setters in the raw sheet using bounded memory."""
    return estimates.find_most_credited_setters(
        read_table(spark, data_dir, "sheet_rows")
    )


def approx_facet_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sudoku table's facet counts from a 10% sample of its puzzles."""
    return estimates.estimate_facet_counts(
        read_base_tables(spark, data_dir), SUDOKU_PUZZLES
    )
