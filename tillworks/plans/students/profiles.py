"""Derive one row per student from the nullable array and map columns of student profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    array_sort,
    array_union,
    arrays_overlap,
    arrays_zip,
    col,
    create_map,
    flatten,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    rand,
    randn,
    sequence,
    shuffle,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillworks.functions.collections import (
    map_from_arrays_keep_last,
    merge_maps,
    size_or_missing,
    sorted_entries,
)
from tillworks.plans.students.scores import MAX_MARK
from tillworks.sources.tables import read_table

_TARGET_LANGUAGE = "Korvo"


def profile_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract collection sizes, elements and nested fields from each profile; missing elements are null."""
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        size_or_missing("languages").alias("language_count"),
        size_or_missing("properties").alias("property_count"),
        try_element_at("languages", lit(1)).alias("first_language"),
        col("properties").getItem("hair").alias("hair"),
        get("answers", 1).getField("choice").alias("second_choice"),
        struct("first_name", "last_name").alias("full_name"),
    )


def language_list_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort, slice and deduplicate each student's languages, and search them for Korvo."""
    languages = col("languages")
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        array_max(languages).alias("highest"),
        array_min(languages).alias("lowest"),
        array_distinct(languages).alias("unique_languages"),
        F.slice(languages, 2, 4).alias("second_to_fifth"),
        array_sort(languages).alias("sorted_up"),
        sort_array(languages, asc=False).alias("sorted_down"),
        array_position(languages, _TARGET_LANGUAGE).alias("korvo_position"),
        array_remove(languages, _TARGET_LANGUAGE).alias("without_korvo"),
        array_contains(languages, _TARGET_LANGUAGE).alias("has_korvo"),
    )


def score_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's scores for the two terms, both as sets and element-wise."""
    scores1 = col("scores1")
    scores2 = col("scores2")
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        array_union(scores1, scores2).alias("in_either"),
        array_except(scores1, scores2).alias("only_first"),
        array_intersect(scores1, scores2).alias("in_both"),
        array_join(scores2.cast("array<string>"), "|", null_replacement="*").alias(
            "second_text"
        ),
        arrays_zip(scores1.alias("score1"), scores2.alias("score2")).alias("paired"),
        arrays_overlap(scores1, scores2).alias("any_shared"),
    )


def score_list_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each student's attempts and generate the sequence between the two terms' first scores."""
    start = get("scores1", 0)
    end = get("scores2", 0)
    is_in_range = start.between(0, MAX_MARK) & end.between(0, MAX_MARK)
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        flatten("attempts").alias("all_attempts"),
        when(is_in_range, sequence(start, end)).alias("mark_run"),
        array_repeat(start, array_size("scores1")).alias("baseline"),
    )


def profile_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build maps from each student's scores, answers and names, keeping the last value for duplicate keys."""
    name_map = create_map(
        lit("first_name"), "first_name", lit("last_name"), "last_name"
    )
    profiles = read_table(spark, data_dir, "student_profiles")
    return profiles.withColumn(
        "scores", map_from_arrays_keep_last("scores1", "scores2")
    ).select(
        "student_id",
        map_keys("scores").alias("score_keys"),
        map_values("scores").alias("score_values"),
        map_entries(
            map_from_arrays_keep_last("answers.question", "answers.choice")
        ).alias("answer_entries"),
        sorted_entries(merge_maps("properties", name_map)).alias("merged_properties"),
    )


def profile_random_draws(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate seeded uniform and normal random values for each student, and randomly order their languages."""
    # Spark seeds each task with the seed plus the partition index; these offsets keep the three
    # columns on different random streams in every partition.
    uniform_seed, normal_seed, shuffle_seed = (
        seed + (stream_index << 32) for stream_index in range(3)
    )
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        rand(uniform_seed).alias("uniform_draw"),
        randn(normal_seed).alias("normal_draw"),
        shuffle("languages", shuffle_seed).alias("mixed_languages"),
    )
