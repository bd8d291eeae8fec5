"""File formats with reader and writer options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import literal_pattern, path_exists


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options shared by its reader and writer."""

    source: str
    options: Mapping[str, str | bool] = field(default_factory=dict)

    def using(self, **options: str | bool | None) -> "FileFormat":
        """Return a copy with option overrides, such as `header` or `sep`; None restores Spark's default."""
        merged = {**self.options, **options}
        return replace(
            self,
            options={
                name: value for name, value in merged.items() if value is not None
            },
        )

    def read(
        self, spark: SparkSession, path: str | Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read files or directories with an explicit schema. As in `write`, paths are literal, not globs."""
        paths = [path] if isinstance(path, str) else path
        return spark.read.load(
            list(map(literal_pattern, paths)), self.source, schema, **self.options
        )

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "error",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `df` to a directory with the given save mode: error, append, ignore or overwrite."""
        # Force static overwrite; a session using dynamic overwrite would leave stale partitions behind.
        writer = df.write.options(partitionOverwriteMode="static").options(
            **self.options
        )
        writer.save(path, self.source, mode, list(partition_by) or None)

    def publish(self, df: DataFrame, path: str, mode: str) -> str:
        """Write `df` and return 'written', 'skipped' or 'refused' instead of raising if the path exists."""
        existed = path_exists(df.sparkSession, path)
        try:
            self.write(df, path, mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            return "refused"
        return "skipped" if existed and mode == "ignore" else "written"

    def export(self, df: DataFrame, path: str, mode: str = "error") -> DataFrame:
        """Write `df` and read it back. `mode` must be 'error' or 'overwrite', so the result has exactly these rows."""
        if mode not in ("error", "overwrite"):
            raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}")
        self.write(df, path, mode)
        return self.read(df.sparkSession, path, df.schema)


PARQUET = FileFormat("parquet", {"compression": "snappy"})
ORC = FileFormat("orc")
JSON_LINES = FileFormat("json", {"mode": "FAILFAST"})
TEXT = FileFormat("text")

# RFC 4180 escapes quotes by doubling them. Without the second option the parser drops NUL characters.
_CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Preserves whitespace and allows multiline fields, so each file is read by a single task;
# `csv_folders.read_checked_csv` lets Spark split files that have no multiline fields.
CSV = FileFormat("csv", _CSV_QUOTING).using(
    multiLine=True,
    lineSep="\n",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# The short name "avro" needs the spark-avro package, but the format itself ships with Spark 4.1.
# If the class is missing, Spark raises an error that names it; there is no fallback format.
AVRO = FileFormat("org.apache.spark.sql.avro.AvroFileFormat")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (`file_name`, `line`) rows."""
    return TEXT.read(spark, path, "line string").select("_metadata.file_name", "line")


def write_sequence_files(df: DataFrame, path: str) -> None:
    """Write two string columns (key, value) as Hadoop SequenceFiles, one per partition.

    This is the only format without a DataFrame writer. PySpark's RDD methods would serialize every pair
    through Python, so their underlying converters are applied directly to the JVM RDD instead.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    text_class = _load_java_class(spark, "org.apache.hadoop.io.Text")
    string_rdd = getattr(df._jdf, "as")(_get_string_pair_encoder(spark)).rdd()
    converter = jvm.JavaToWritableConverter()
    writable_rdd = jvm.JavaPairRDD.fromJavaRDD(
        jvm.PythonHadoopUtil.convertRDD(string_rdd, converter, converter).toJavaRDD()
    )
    output_format = _load_java_class(
        spark, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
    )
    writable_rdd.saveAsNewAPIHadoopFile(path, text_class, text_class, output_format)


def read_sequence_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Hadoop SequenceFiles of Text pairs entirely in the JVM; `schema` names the key and value columns."""
    jvm = spark._jvm
    jsc = spark._jsc
    text_class = _load_java_class(spark, "org.apache.hadoop.io.Text")
    broadcast_conf = jsc.broadcast(
        jvm.org.apache.spark.util.SerializableConfiguration(jsc.hadoopConfiguration())
    )
    converter = jvm.WritableToJavaConverter(broadcast_conf)
    writable_rdd = jsc.sequenceFile(literal_pattern(path), text_class, text_class).rdd()
    string_rdd = jvm.PythonHadoopUtil.convertRDD(writable_rdd, converter, converter)
    pair_dataset = spark._jsparkSession.createDataset(
        string_rdd, _get_string_pair_encoder(spark)
    )
    return DataFrame(pair_dataset.toDF(), spark).toDF(*schema.names)


def _get_string_pair_encoder(spark: SparkSession):
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.STRING(), encoders.STRING())


def _load_java_class(spark: SparkSession, class_name: str):
    return spark._jvm.java.lang.Class.forName(class_name)
