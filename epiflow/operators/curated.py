"""Hand-entered outbreak records conformed to the clean schema."""

from pyspark.sql import DataFrame, functions as F

from ..functions.counts import whole_number
from .merge import master_upsert, order_key
from ..functions.text import ustrip
from ..schemas import CDC_COLUMNS, CLEAN_COLUMNS
from ..vocabulary import CURATED_FILE_NAME, DEFAULT_AS_OF

_KEPT_AS_TYPED = ["source", "data_type", "url", "title", "strain", "country", "state_province", "published_date"]


def curated_load(records: DataFrame, as_of=DEFAULT_AS_OF, file_name=CURATED_FILE_NAME) -> DataFrame:
    """Text fields are kept as typed; counts are whole numbers or null ('7', ' 12 ',
    '7.0' give 7 and 12; '' and 'n/a' give null); the rate is the stripped text read as
    a double ('36.70%' gives null); collected_at is the load date and source_file the
    seed file name. Curated rows keep their own rate, 0.0 included."""
    cols = {c: F.col(c).cast("string") for c in _KEPT_AS_TYPED}
    cols.update(
        confirmed_cases=whole_number(F.col("confirmed_cases").cast("string")),
        confirmed_deaths=whole_number(F.col("confirmed_deaths").cast("string")),
        case_fatality_rate=ustrip(F.col("case_fatality_rate").cast("string")).try_cast("double"),
        collected_at=F.lit(str(as_of)),
        source_file=F.lit(file_name),
    )
    cols.update({c: F.lit(None).cast("string") for c in CDC_COLUMNS})
    return records.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS], "entry_seq")


def curated_upsert(master: DataFrame, curated: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overlay hand-entered records on the master in entry order: conformed rows rank
    after every master row, the last entry per URL wins whole, and curated rows keep
    their own fatality rate (0.0 included)."""
    conformed = curated if "case_fatality_rate" in curated.columns and \
        dict(curated.dtypes).get("case_fatality_rate") == "double" else curated_load(curated, as_of)
    return master_upsert(master, conformed, batch_key=order_key(1, pos="entry_seq"))
