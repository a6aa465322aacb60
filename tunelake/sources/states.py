"""State code to state name lookup table."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.schemas import schema_of
from tunelake.sources.literals import create_local_df

STATE_SCHEMA = schema_of("stateCode", "stateName")

# The postal codes of the US states, territories and military regions, with their display names.
US_STATES = """
    AA Armed Forces America, AE Armed Forces, AK Alaska, AL Alabama, AP Armed Forces Pacific,
    AR Arkansas, AZ Arizona, CA California, CO Colorado, CT Connecticut, DC Washington DC,
    DE Delaware, FL Florida, GA Georgia, GU Guam, HI Hawaii, IA Iowa, ID Idaho, IL Illinois,
    IN Indiana, KS Kansas, KY Kentucky, LA Louisiana, MA Massachusetts, MD Maryland, ME Maine,
    MI Michigan, MN Minnesota, MO Missouri, MS Mississippi, MT Montana, NC North Carolina,
    ND North Dakota, NE Nebraska, NH New Hampshire, NJ New Jersey, NM New Mexico, NV Nevada,
    NY New York, OH Ohio, OK Oklahoma, OR Oregon, PA Pennsylvania, PR Puerto Rico,
    RI Rhode Island, SC South Carolina, SD South Dakota, TN Tennessee, TX Texas, UT Utah,
    VA Virginia, VI Virgin Islands, VT Vermont, WA Washington, WI Wisconsin, WV West Virginia,
    WY Wyoming
"""


def us_state_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup, used when a lake has no lookup file configured."""
    entries = (entry.strip().split(" ", 1) for entry in US_STATES.split(","))
    return create_local_df(spark, entries, STATE_SCHEMA)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of stateCode and stateName with a header row and an optional byte-order mark."""
    # Preserve empty names: only a literal \N is read as null.
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, nullValue=r"\N"
    )
    return reader.csv(path, STATE_SCHEMA)


def write_state_codes(state_codes: DataFrame, path: str) -> None:
    """Write a lookup as CSV for `read_state_codes`, preserving its values exactly."""
    state_codes.select(*STATE_SCHEMA.names).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
