"""Export plain files that any program can read directly into a user-specified folder.

An export only manages files named like ``export-00000.csv``. A rerun overwrites those files and
replaces any leftover ones with header-only files. Existing paths are never deleted, so unrelated
files in the folder are safe.
"""

import re

from pyspark.sql import DataFrame

from tillwise.sources import folders
from tillwise.sources.formats import FileFormat


def export(df: DataFrame, folder: str, file_format: FileFormat) -> DataFrame:
    """Overwrite the export in ``folder`` with ``df`` and return the rows read back from it.

    All files are staged in a hidden subfolder, so a failed job leaves the previous export intact.
    They are then renamed into place one by one. If that short step is interrupted, rerun the job.
    """
    spark = df.sparkSession
    suffix = file_format.suffix

    def stage_files(output_df: DataFrame, path: str) -> list[str]:
        output_df.write.save(path, file_format.name, **file_format.writing)
        return [f"{path}/{name}" for name in folders.entries(spark, path, "part-*")]

    def format_name(index: int) -> str:
        return f"export-{index:05d}.{suffix}"

    with folders.temporary_folder(spark, folder, prefix="_") as staging:
        files = {
            format_name(i): path
            for i, path in enumerate(stage_files(df, f"{staging}/rows"))
        }
        for name in folders.entries(spark, folder):
            if re.fullmatch(rf"export-\d+\.{suffix}", name) and name not in files:
                (files[name],) = stage_files(df.limit(0), f"{staging}/{name}")
        for name, path in files.items():
            folders.publish_file(spark, path, f"{folder}/{name}")
    paths = [f"{folder}/{name}" for name in files]
    return spark.read.load(paths, file_format.name, df.schema, **file_format.reading)
