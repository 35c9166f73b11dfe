"""Schemas for all input files and Parquet tables."""

# Schemas of the headerless CSV inputs, with columns in file order.
OBSERVATION_SCHEMA = (
    "station string, obs_date string, observation string, obs_value int, "
    "mflag string, qflag string, sflag string, obstime string"
)
STATION_HIGH_SCHEMA = "station string, obs_date date, latitude float, longitude float, elevation float, tmax float"
COLOUR_VOTE_SCHEMA = "r int, g int, b int, word string, confidence string"
CUSTOMER_SCHEMA = (
    "custid string, custname string, street string, city string, province string, "
    "postalcode string"
)
PAYMENT_METHOD_SCHEMA = (
    "pmid string, custid string, card_number string, expdate string, mtype string"
)
PURCHASE_SCHEMA = "purchid string, custid string, pmid string, amenid string, pdate date, amount decimal(7,2)"
POSTAL_PREFIX_SCHEMA = "city string, pcprefix string"

# Schemas that add the arrival date, which is used to order corrections.
DELIVERED_OBSERVATION_SCHEMA = f"{OBSERVATION_SCHEMA}, arrived date"
DELIVERED_PURCHASE_SCHEMA = f"{PURCHASE_SCHEMA}, arrived date"

FILE_LINE_SCHEMA = "file_name string, line string"
MESSAGE_SCHEMA = "shard bigint, msg_offset bigint, sent_at timestamp, payload binary"

# Schemas of the Parquet tables in a data folder. The *_lines tables contain raw lines from text files.
TABLES = {
    "documents": "doc_id bigint, text string",
    "comment_lines": FILE_LINE_SCHEMA,
    "pagecount_lines": FILE_LINE_SCHEMA,
    "amenity_lines": FILE_LINE_SCHEMA,
    "link_lines": "line string, title string",
    "log_lines": "file_name string, line_no bigint, line string",
    "observations": DELIVERED_OBSERVATION_SCHEMA,
    "station_tmax": STATION_HIGH_SCHEMA,
    "colour_votes": COLOUR_VOTE_SCHEMA,
    "xy_messages": MESSAGE_SCHEMA,
    "customers": CUSTOMER_SCHEMA,
    "paymentmethods": PAYMENT_METHOD_SCHEMA,
    "purchases": DELIVERED_PURCHASE_SCHEMA,
}
