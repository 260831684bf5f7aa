"""Default vocabularies and constants of the surveillance jobs.

Each value here is a parameter default; jobs accept their own lists and tables.
"""

# Topic vocabulary: a text is on topic when any of these lower-case keywords is a substring.
DEFAULT_KEYWORDS = [
    "hantavirus", "hanta", "andes virus", "andes strain", "hcps", "hps",
    "hondius", "hantaviral", "sin nombre", "hantaan", "seoul virus",
]

# Collector names and the data type each one emits.
RSS_SOURCE, RSS_DATA_TYPE = "WHO_RSS", "news_item"
PAGE_SOURCE, PAGE_DATA_TYPE = "WHO_DON", "official_don_report"
API_SOURCE, API_DATA_TYPE = "CDC_API", "surveillance_record"
FEED_PROBE_SOURCE, JSON_PROBE_SOURCE = "DIAG_RSS", "DIAG_JSON"

# Rows whose source contains this marker (case-sensitive) are surveillance-API rows.
SURVEILLANCE_MARKER = "CDC"

# Address of the surveillance dataset; API rows get this plus '#<position>' as their URL.
SURVEILLANCE_DATASET_URL = "https://open-data.example.gov/resource/hx7q-2mfd"

# Fragment under which an outbreak page's row gives the total of its other rows.
CLUSTER_TOTAL = "cluster-total"

# Stored summary length, in characters, per collector.
SUMMARY_CHARS = {RSS_SOURCE: 600, PAGE_SOURCE: 800}

# Record caps per JSON answer role.
RECORD_LIMITS = {"primary": 1000, "fallback": 50, "probe": 5}

# Page title used when a report page has no h1, and the placeholder for an untitled feed item.
DEFAULT_PAGE_TITLE = "WHO DON Report"
NO_TITLE = "NO TITLE"
SAMPLE_TITLE_CHARS = 80
SAMPLE_TITLES = 3
JSON_PROFILE_KEYS = 6

# Name stamped on hand-entered records, and the default load date.
CURATED_FILE_NAME = "seed_data_manual.csv"
DEFAULT_AS_OF = "2026-09-01"

# Defaults applied when a raw column is absent from an input (not when a cell is null).
RAW_ABSENT_DEFAULTS = {
    "source": "Unknown", "strain": "Unknown", "data_type": "Unknown",
    "title": "", "summary": "", "url": "", "published_date": "", "collected_at": "",
}
