"""Column lists, header text and missing-value tokens of the incident data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a delivered incident line, in delivered order.
LINE_FIELDS = [
    "imonth", "iday", "country_txt", "region_txt", "provstate", "city",
    "success", "suicide", "attacktype1_txt", "natlty1_txt", "weaptype1_txt",
    "gname", "targtype1_txt",
]

# A header line is exactly the field names joined by commas.
HEADER_TEXT = ",".join(LINE_FIELDS)

# Integer fields of the delivered lines; the rest are text.
LINE_INT_FIELDS = ["imonth", "iday", "success", "suicide"]

# The 12 model columns (the line fields without provstate), in model order.
MODEL_COLUMNS = [
    "imonth", "iday", "country_txt", "region_txt", "city", "success",
    "suicide", "attacktype1_txt", "natlty1_txt", "weaptype1_txt", "gname",
    "targtype1_txt",
]

# Model columns that are categorical text and get a dictionary code.
STRING_MODEL_COLUMNS = [c for c in MODEL_COLUMNS if c not in LINE_INT_FIELDS]

# Model columns used as raw numbers.
NUMERIC_MODEL_COLUMNS = [c for c in MODEL_COLUMNS if c in LINE_INT_FIELDS]

# Text that reads as a missing value in delivered CSV (the common spreadsheet
# and dataframe conventions), compared with exact case.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Target categories counted as government targets.
DIPLOMATIC = "Government (Diplomatic)"
GOVERNMENT_GENERAL = "Government (General)"

# The wide export, in file order.
EXPORT_SCHEMA = T.StructType([
    T.StructField("eventid", T.LongType()),
    T.StructField("iyear", T.IntegerType()),
    T.StructField("imonth", T.IntegerType()),
    T.StructField("iday", T.IntegerType()),
    T.StructField("approxdate", T.StringType()),
    T.StructField("extended", T.IntegerType()),
    T.StructField("country", T.IntegerType()),
    T.StructField("country_txt", T.StringType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("region_txt", T.StringType()),
    T.StructField("provstate", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("success", T.IntegerType()),
    T.StructField("suicide", T.IntegerType()),
    T.StructField("attacktype1_txt", T.StringType()),
    T.StructField("attacktype2_txt", T.StringType()),
    T.StructField("targtype1_txt", T.StringType()),
    T.StructField("target1", T.StringType()),
    T.StructField("natlty1_txt", T.StringType()),
    T.StructField("gname", T.StringType()),
    T.StructField("weaptype1_txt", T.StringType()),
    T.StructField("nkill", T.DoubleType()),
    T.StructField("nwound", T.DoubleType()),
    T.StructField("property", T.IntegerType()),
    T.StructField("propvalue", T.DoubleType()),
    T.StructField("ransom", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("motive", T.StringType()),
    T.StructField("dbsource", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
])

EXPORT_COLUMNS = EXPORT_SCHEMA.fieldNames()

# Categorical text columns of the export, used by skew and frequency reports.
EXPORT_CATEGORICAL = [
    "country_txt", "region_txt", "provstate", "city", "attacktype1_txt",
    "attacktype2_txt", "targtype1_txt", "natlty1_txt", "gname",
    "weaptype1_txt", "dbsource",
]

# Small integer columns of the export that behave like categories.
EXPORT_SMALL_INTS = [
    "iyear", "imonth", "iday", "extended", "success", "suicide", "property",
    "ransom",
]

# Delivered lines: one row per physical line of a delivered file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Key/number pairs handed over by a counting map step.
TALLY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Admission documents exported from a document collection.
ADMISSION_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

# Declared admission fields: (JSON name, column name, integer field?).
ADMISSION_FIELDS = [
    ("Serial No", "serial_no", True),
    ("GRE Score", "gre_score", True),
    ("TOEFL Score", "toefl_score", True),
    ("University Rating", "university_rating", True),
    ("SOP", "sop", False),
    ("LOR", "lor", False),
    ("CGPA", "cgpa", False),
    ("Research", "research", True),
    ("Chance of Admit", "chance_of_admit", False),
]

# Regression features and label of the admission model.
ADMISSION_FEATURES = [
    "gre_score", "toefl_score", "university_rating", "sop", "lor", "cgpa",
    "research",
]
ADMISSION_LABEL = "chance_of_admit"
