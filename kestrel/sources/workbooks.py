"""Loading named sheets of .xlsx workbooks, from a folder or a table of files, into one table.

Spark has no spreadsheet source, so the files are read with the ``binaryFile``
source (one row per workbook, files spread over tasks) and each task parses
its workbooks' sheet into text cells.  Types come from the declared schema and
are applied on the JVM: numbers and text cast directly, and timestamp cells
accept both ISO text and spreadsheet serial day numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.xlsx_cells import sheet_reader
from kestrel.sources.tables import INVOICE_LINES

# Days from the spreadsheet epoch (1899-12-30) to 1970-01-01.
SERIAL_EPOCH_OFFSET = 25569
#: Headers of the retail workbooks' line sheets.
LINE_HEADERS = {"Invoice": "invoice", "StockCode": "stock_code", "Description": "description", "Quantity": "quantity",
                "InvoiceDate": "invoice_date", "Price": "price", "Customer ID": "customer_id", "Country": "country"}
LINE_SHEETS = ("Year 2021-2022", "Year 2022-2023")


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        serial = text.try_cast("double")
        # a day number of today is exact to about a microsecond, so only milliseconds are kept
        from_serial = F.timestamp_millis(F.round((serial - SERIAL_EPOCH_OFFSET) * 86_400_000).cast("long"))
        return F.when(serial.isNotNull(), from_serial.cast(dtype)).otherwise(text.try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.coalesce(text.try_cast(dtype), text.try_cast("double").cast(dtype))
    return text.try_cast(dtype)


def read_sheet(spark: SparkSession, folder: str, sheet: str, schema: T.StructType,
               glob: str = "*.xlsx") -> DataFrame:
    """The named sheet of every workbook below ``folder``, typed by ``schema``, plus ``source_file``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    names = schema.fieldNames()
    out_schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "source_file"]])
    cells = files.mapInPandas(sheet_reader((sheet,), names), out_schema)
    return cells.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], "source_file")


def invoice_workbooks(books: DataFrame, sheets: tuple[str, ...] = LINE_SHEETS) -> DataFrame:
    """Invoice lines of all ``sheets`` of the workbooks in ``books(file_name, content)``; a missing sheet has none.

    Workbooks are dealt out over the tasks one by one.  Rows without any value are no lines.
    """
    fields = [INVOICE_LINES[name] for name in LINE_HEADERS.values()]
    tasks = int(books.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = books.select(F.col("file_name").alias("path"), "content").repartition(tasks)
    out_schema = T.StructType([T.StructField(n, T.StringType()) for n in [*LINE_HEADERS, "source_file"]])
    cells = files.mapInPandas(sheet_reader(sheets, list(LINE_HEADERS)), out_schema).dropna("all", subset=[f"`{h}`" for h in LINE_HEADERS])
    return cells.select(*[_typed(F.col(f"`{h}`"), f.dataType).alias(f.name) for h, f in zip(LINE_HEADERS, fields)])


def workbook_ingest(spark: SparkSession, folder: str, sheet: str, schema: T.StructType = INVOICE_LINES) -> DataFrame:
    """Invoice lines from one named sheet of every workbook in ``folder``."""
    return read_sheet(spark, folder, sheet, schema).drop("source_file")
