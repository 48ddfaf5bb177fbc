"""Console sink: show result rows on the driver's standard output.

Printing pulls rows to the driver, so it is meant for trying jobs by hand;
``rows`` bounds how many rows one batch shows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def print_rows(df: DataFrame) -> None:
    """Print every row where it is computed, to the workers' standard output; none travels to the driver."""
    def show(batches):
        for batch in batches:
            if batch.num_rows:
                sys.stdout.write("\n".join(batch.column(0).to_pylist()) + "\n")
                sys.stdout.flush()
            yield batch.slice(0, 0)

    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in df.columns])
    df.select(line.alias("line")).mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()


def write_console(df: DataFrame, rows: int = 20, truncate: bool = False,
                  checkpoint: str | None = None, output_mode: str = "append") -> StreamingQuery | None:
    """Show a batch DataFrame, or start a console sink for a streaming one."""
    if not df.isStreaming:
        df.show(rows, truncate=truncate)
        return None
    writer = (df.writeStream.format("console").outputMode(output_mode)
              .option("numRows", str(rows)).option("truncate", str(truncate).lower()))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
