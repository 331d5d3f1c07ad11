"""Museum document jobs: query and change the artist and artwork collections.

A collection is a table with one row per document: ``_id`` plus nullable typed fields, where a
missing field and NULL are the same. Array fields (an artwork's artist names and numbers) are
matched with two-valued predicates: "no match" is false, never NULL, so negations keep every
document they should. Changes return the whole new collection, written to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.functions.predicates import array_all, array_any, array_none, is_true
from multimodel.operators.changes import (delete_where, insert_rows, replace_first, set_fields)
from multimodel.operators.integrity import KeyViolation, cluster_by_columns
from multimodel.operators.sketches import approx_distinct
from multimodel.operators.relational import count_where, distinct_values, top_k
from multimodel.session import new_location
from multimodel.sources.files import load_json_array
from multimodel.sources.sinks import Checked, TableVersions, write_table, write_tables
from multimodel.sources.tables import SCHEMAS, read_table

# Documents added by ``artist_insert_documents``; fields they omit become NULL.
NEW_ARTISTS = [
    {"DisplayName": "Mira Castellan", "Nationality": "American", "Gender": "Female",
     "BeginDate": 1985},
    {"DisplayName": "Oren Vask", "Nationality": "Canadian", "BeginDate": 1979},
]
ARTIST_NUMBER = 1
REPLACEMENT_NUMBER = 999999999
ARTWORK_FIELDS = ["_id", "Artist", "Title", "Classification"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_location(spark, job)


def _artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artists")


def _artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artworks")


# ---------------------------------------------------------------------------------------------
# Loading and changing the artist collection

def import_artists_json(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Import artist documents from JSON array files with the declared schema and store them.

    Absent keys become NULL and ``_id`` values are kept as written (a document without one gets
    an id assigned once, here, and stored).
    """
    out = _out(spark, out_dir, "artists_import")
    return write_table(load_json_array(spark, path, SCHEMAS["artists"]), f"{out}/artists")


def new_document_ids(n: int) -> list[str]:
    """``n`` fresh 24-hex-digit document ids, drawn on the driver once so they never change."""
    import secrets
    return [secrets.token_hex(12) for _ in range(n)]


def artist_insert_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The artist collection with two partial documents added; omitted fields are NULL.

    Each new document gets a new id, checked against the collection, before it is stored.
    """
    out = _out(spark, out_dir, "artists")
    artists = _artists(spark, data_dir)
    ids = new_document_ids(len(NEW_ARTISTS))
    docs = spark.createDataFrame(
        [{"_id": i, **d} for i, d in zip(ids, NEW_ARTISTS)],
        "_id string, DisplayName string, Nationality string, Gender string, BeginDate bigint")
    if artists.join(docs.select("_id"), "_id", "left_semi").limit(1).count():
        raise KeyViolation("new document id already in use")
    return write_table(insert_rows(artists, docs).table, f"{out}/artists")


def name_of_artist(artists: DataFrame, number: int = ARTIST_NUMBER):
    """Scalar: DisplayName of the document with ConstituentID ``number`` (least ``_id``)."""
    return artists.where(F.col("ConstituentID") == number).orderBy("_id").limit(1) \
        .select("DisplayName").scalar()


def artist_replace_document(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the first document (least ``_id``) named like artist 1 by a new document.

    The replacement keeps only the id: DisplayName, ConstituentID 999999999, other fields NULL.
    Every other document is unchanged; the count of replaced documents is stored beside.
    """
    out = _out(spark, out_dir, "artists")
    artists = _artists(spark, data_dir)
    name = name_of_artist(artists)
    change = replace_first(artists, F.col("DisplayName") == name,
                           {"DisplayName": name, "ConstituentID": F.lit(REPLACEMENT_NUMBER)})
    return change.store(f"{out}/artists", f"{out}/replaced")


def artist_set_fields(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      nationality: str = "Dutch", residence: str = "Utrecht") -> DataFrame:
    """Add ``Residence`` to every document of one nationality; other documents get NULL."""
    out = _out(spark, out_dir, "artists")
    change = set_fields(_artists(spark, data_dir), F.col("Nationality") == nationality,
                        {"Residence": F.lit(residence)})
    return change.store(f"{out}/artists", f"{out}/updated")


def artist_delete_where(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove documents whose Nationality is exactly ``Nationality unknown``; NULL stays."""
    out = _out(spark, out_dir, "artists")
    change = delete_where(_artists(spark, data_dir), F.col("Nationality") == "Nationality unknown")
    return change.store(f"{out}/artists", f"{out}/deleted")


ARTIST_SET_FIELDS_SQL = """
SELECT *, CASE WHEN Nationality = 'Dutch' THEN 'Utrecht' END AS Residence FROM artists
"""
ARTIST_DELETE_WHERE_SQL = """
SELECT * FROM artists WHERE Nationality IS NULL OR Nationality <> 'Nationality unknown'
"""
ARTIST_REPLACE_DOCUMENT_SQL = """
WITH x AS (SELECT DisplayName AS n FROM artists WHERE ConstituentID = 1 ORDER BY _id LIMIT 1),
m AS (SELECT min(_id) AS id FROM artists WHERE DisplayName = (SELECT n FROM x))
SELECT _id,
  CASE WHEN _id = (SELECT id FROM m) THEN 999999999 ELSE ConstituentID END AS ConstituentID,
  DisplayName,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE ArtistBio END AS ArtistBio,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE Nationality END AS Nationality,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE Gender END AS Gender,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE BeginDate END AS BeginDate,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE EndDate END AS EndDate,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE ULAN END AS ULAN,
  CASE WHEN _id = (SELECT id FROM m) THEN NULL ELSE WikiQID END AS WikiQID
FROM artists
"""


# ---------------------------------------------------------------------------------------------
# Artist queries

def artist_distinct_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Gender values, compared exactly; a missing value is reported once as NULL."""
    return distinct_values(_artists(spark, data_dir), "Gender")


ARTIST_DISTINCT_GENDER_SQL = "SELECT DISTINCT Gender FROM artists"


def artist_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all documents, and those whose Gender is exactly Male or Female, in one scan."""
    return count_where(_artists(spark, data_dir),
                       {"male": F.col("Gender") == "Male", "female": F.col("Gender") == "Female"},
                       total="artists")


ARTIST_GENDER_COUNTS_SQL = """
SELECT count(*) AS artists, count(*) FILTER (WHERE Gender = 'Male') AS male,
       count(*) FILTER (WHERE Gender = 'Female') AS female FROM artists
"""


def artist_find_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document with the least ``_id``, with only its number, name and nationality."""
    return top_k(_artists(spark, data_dir), [F.asc("_id")], 1) \
        .select("_id", "ConstituentID", "DisplayName", "Nationality")


ARTIST_FIND_ONE_SQL = """
SELECT _id, ConstituentID, DisplayName, Nationality FROM artists ORDER BY _id LIMIT 1
"""


def artists_by_nationality_excluding(spark: SparkSession, data_dir: str,
                                     nationality: str = "American") -> DataFrame:
    """Documents of one nationality with every field except the two external identifiers."""
    return _artists(spark, data_dir).where(F.col("Nationality") == nationality) \
        .drop("ULAN", "WikiQID")


ARTISTS_BY_NATIONALITY_EXCLUDING_SQL = """
SELECT * EXCLUDE (ULAN, WikiQID) FROM artists WHERE Nationality = 'American'
"""


def artists_begin_end_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists born 1700 to 1800 who died 1800 to 1900, bounds inclusive (0 means unknown)."""
    return _artists(spark, data_dir).where(F.col("BeginDate").between(1700, 1800)
                                           & F.col("EndDate").between(1800, 1900))


ARTISTS_BEGIN_END_RANGE_SQL = """
SELECT * FROM artists WHERE BeginDate BETWEEN 1700 AND 1800 AND EndDate BETWEEN 1800 AND 1900
"""


def artists_by_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose DisplayName is in the list: the two inserted names and artist 1's names."""
    artists = _artists(spark, data_dir)
    listed = spark.createDataFrame([(d["DisplayName"],) for d in NEW_ARTISTS], "DisplayName string") \
        .unionByName(artists.where(F.col("ConstituentID") == ARTIST_NUMBER).select("DisplayName"))
    return artists.join(listed.distinct(), "DisplayName", "left_semi").select(*artists.columns)


ARTISTS_BY_NAME_LIST_SQL = """
SELECT * FROM artists WHERE DisplayName IN ('Mira Castellan', 'Oren Vask')
   OR DisplayName IN (SELECT DisplayName FROM artists WHERE ConstituentID = 1)
"""


def artists_gender_or_null_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose Gender is Male, Female or missing, sorted by Gender (NULL first), then _id."""
    artists = _artists(spark, data_dir)
    gender = F.col("Gender")
    return artists.where(gender.isin("Male", "Female") | gender.isNull()) \
        .select("_id", "Gender", "DisplayName").orderBy(gender.asc_nulls_first(), "_id")


ARTISTS_GENDER_OR_NULL_SORTED_SQL = """
SELECT _id, Gender, DisplayName FROM artists WHERE Gender IN ('Male', 'Female') OR Gender IS NULL
ORDER BY Gender NULLS FIRST, _id
"""


# ---------------------------------------------------------------------------------------------
# Artwork queries

def artworks_by_constituent_latest(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` latest-dated artworks listing artist 1 (Date as text, descending, NULL last)."""
    works = _artworks(spark, data_dir).where(
        is_true(F.array_contains("ConstituentID", ARTIST_NUMBER)))
    return top_k(works, [F.col("Date").desc_nulls_last(), F.asc("_id")], k) \
        .select("_id", "Artist", "Title", "Classification", "Date")


ARTWORKS_BY_CONSTITUENT_LATEST_SQL = """
SELECT _id, Artist, Title, Classification, Date FROM artworks
WHERE list_contains(ConstituentID, 1) ORDER BY Date DESC NULLS LAST, _id LIMIT 3
"""


def artworks_by_constituent_and_class(spark: SparkSession, data_dir: str,
                                      classification: str = "Print") -> DataFrame:
    """Artworks listing artist 1 whose Classification is exactly ``classification``."""
    return _artworks(spark, data_dir).where(
        is_true(F.array_contains("ConstituentID", ARTIST_NUMBER))
        & (F.col("Classification") == classification)) \
        .select("_id", "ConstituentID", "Classification", "Title", "Date")


ARTWORKS_BY_CONSTITUENT_AND_CLASS_SQL = """
SELECT _id, ConstituentID, Classification, Title, Date FROM artworks
WHERE list_contains(ConstituentID, 1) AND Classification = 'Print'
"""


def frequent_artist_names(artworks: DataFrame, k: int = 2):
    """Scalar array: the ``k`` most frequent non-NULL names over all Artist elements.

    Ties go to the smaller name. Counting is a partial-aggregated word count over the exploded
    arrays; the result is a scalar subquery of the plan, not a value collected by the driver.
    """
    names = artworks.select(F.explode("Artist").alias("name")).where(F.col("name").isNotNull())
    top = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "name").limit(k)
    return top.agg(F.collect_list("name")).scalar()


def artworks_any_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artworks listing at least one of the two most frequent artist names."""
    works = _artworks(spark, data_dir)
    return works.where(array_any("Artist", frequent_artist_names(works))).select(*ARTWORK_FIELDS)


def artworks_all_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artworks listing both of the two most frequent artist names."""
    works = _artworks(spark, data_dir)
    return works.where(array_all("Artist", frequent_artist_names(works))).select(*ARTWORK_FIELDS)


def artworks_no_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artworks listing neither of the two most frequent names, including those with no list."""
    works = _artworks(spark, data_dir)
    return works.where(array_none("Artist", frequent_artist_names(works))).select(*ARTWORK_FIELDS)


_TOP_NAMES_SQL = """
  SELECT name FROM (SELECT unnest(Artist) AS name FROM artworks) WHERE name IS NOT NULL
  GROUP BY name ORDER BY count(*) DESC, name LIMIT 2"""

ARTWORKS_ANY_ARTIST_SQL = f"""
WITH l AS ({_TOP_NAMES_SQL})
SELECT _id, Artist, Title, Classification FROM artworks a
WHERE EXISTS (SELECT 1 FROM l WHERE list_contains(a.Artist, l.name))
"""
ARTWORKS_ALL_ARTISTS_SQL = f"""
WITH l AS ({_TOP_NAMES_SQL})
SELECT _id, Artist, Title, Classification FROM artworks a
WHERE (SELECT count(*) FROM l) > 0
  AND (SELECT count(*) FROM l WHERE list_contains(a.Artist, l.name)) = (SELECT count(*) FROM l)
"""
ARTWORKS_NO_ARTIST_SQL = f"""
WITH l AS ({_TOP_NAMES_SQL})
SELECT _id, Artist, Title, Classification FROM artworks a
WHERE NOT EXISTS (SELECT 1 FROM l WHERE list_contains(a.Artist, l.name))
"""


def artworks_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artworks per artist nationality, following each artwork's artist numbers to the artists.

    An artwork counts once per nationality however many of its artists (or duplicate artist
    documents) share it; artworks whose numbers match no artist count nowhere. The artist side
    is reduced to distinct (number, nationality) pairs before the join, and the join to the hot
    artist number is split by adaptive skew handling.
    """
    pairs = _artworks(spark, data_dir).select("_id", F.explode("ConstituentID").alias("cid")) \
        .where(F.col("cid").isNotNull())
    nat = _artists(spark, data_dir).select(F.col("ConstituentID").alias("cid"), "Nationality") \
        .distinct()
    return pairs.join(nat, "cid").select("_id", "Nationality").distinct() \
        .groupBy("Nationality").agg(F.count(F.lit(1)).alias("artworks"))


ARTWORKS_PER_NATIONALITY_SQL = """
SELECT Nationality, count(*) AS artworks FROM (
  SELECT DISTINCT a._id, r.Nationality
  FROM (SELECT _id, unnest(ConstituentID) AS cid FROM artworks) a
  JOIN artists r ON r.ConstituentID = a.cid)
GROUP BY Nationality
"""


def artist_artwork_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist number found on artworks: the number of artworks listing it and the artist's
    DisplayName (from the document with the least ``_id``; NULL when no document has it).

    Artworks are counted per number with map-side combining, so the most prolific artist adds one
    row per partition to the shuffle; names are joined to the counts, not to the artworks.
    """
    counts = _artworks(spark, data_dir) \
        .select("_id", F.explode(F.array_distinct("ConstituentID")).alias("ConstituentID")) \
        .where(F.col("ConstituentID").isNotNull()) \
        .groupBy("ConstituentID").agg(F.count(F.lit(1)).alias("artworks"))
    names = _artists(spark, data_dir).groupBy("ConstituentID").agg(
        F.min(F.struct("_id", "DisplayName")).alias("doc")) \
        .select("ConstituentID", F.col("doc.DisplayName").alias("DisplayName"))
    return counts.join(names, "ConstituentID", "left") \
        .select("ConstituentID", "DisplayName", "artworks")


ARTIST_ARTWORK_COUNTS_SQL = """
WITH c AS (SELECT cid, count(*) AS artworks FROM (
             SELECT DISTINCT _id, unnest(ConstituentID) AS cid FROM artworks) WHERE cid IS NOT NULL
           GROUP BY cid),
n AS (SELECT ConstituentID, DisplayName FROM (
        SELECT ConstituentID, DisplayName, row_number() OVER (PARTITION BY ConstituentID ORDER BY _id) AS rn
        FROM artists) WHERE rn = 1)
SELECT c.cid AS ConstituentID, n.DisplayName, c.artworks FROM c LEFT JOIN n ON n.ConstituentID = c.cid
"""


def artwork_distinct_artists_approx(spark: SparkSession, data_dir: str,
                                    max_relative_error: float = 0.05) -> DataFrame:
    """Per Classification, a sketch estimate of its distinct artist numbers (0 if none)."""
    return _artworks(spark, data_dir) \
        .select("Classification", F.explode_outer("ConstituentID").alias("cid")) \
        .groupBy("Classification") \
        .agg(approx_distinct("cid", max_relative_error).alias("artists_estimate"))


# ---------------------------------------------------------------------------------------------
# Remodelling

def artists_cluster_by_years(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files: int | None = None) -> DataFrame:
    """The artist collection laid out by BeginDate and EndDate together, contents unchanged, so that a
    filter on either year skips most files."""
    out = _out(spark, out_dir, "artists_by_years")
    return cluster_by_columns(_artists(spark, data_dir), ["BeginDate", "EndDate"], f"{out}/artists", files)


ARTISTS_CLUSTER_BY_YEARS_SQL = "SELECT * FROM artists"


def museum_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remodel the documents into keyed tables: artists, artworks and the artists listed on each artwork.

    Returns the links: one row per artwork and position in its two artist lists, with the number and
    name that stand there and the ``_id`` of the artist document with that number (the greatest, if
    there are several). Links without such a document are stored apart as well.
    """
    out = _out(spark, out_dir, "museum_normalized")
    artists, works = _artists(spark, data_dir), _artworks(spark, data_dir)
    fields = [c for c in artists.columns if c not in ("_id", "ConstituentID")]
    numbered = (artists.where(F.col("ConstituentID").isNotNull()).groupBy("ConstituentID")
                .agg(F.max(F.struct("_id", *fields)).alias("doc")).select("doc._id", "ConstituentID", *(f"doc.{c}" for c in fields)))
    lists = [F.coalesce(c, F.array().cast(works.schema[c].dataType)).alias(c) for c in ("ConstituentID", "Artist")]
    listed = (works.select(F.col("_id").alias("artwork_id"), *lists)
              .select("artwork_id", F.posexplode(F.arrays_zip("ConstituentID", "Artist")).alias("position", "entry"))
              .select("artwork_id", (F.col("position") + 1).cast("long").alias("position"), "entry.ConstituentID",
                      F.col("entry.Artist").alias("listed_name")))
    versions = TableVersions(spark, out)
    version = versions.new_version_id()
    # Stored first: Spark can split the works of a frequent artist only if the other side isn't being grouped.
    ids = (write_table(numbered, versions.version_path(version, "artists"))
           .select("ConstituentID", F.col("_id").alias("artist_id")))
    rest = {"artworks": works.drop("ConstituentID", "Artist"),
            "artwork_artists": listed.join(ids, "ConstituentID", "left").select(
                "artwork_id", "position", "ConstituentID", "listed_name", "artist_id")}
    write_tables({versions.version_path(version, name): df for name, df in rest.items()})
    versions.seal(version, ["artists", *rest])
    links = versions.read("artwork_artists", version)
    write_table(links.where("artist_id IS NULL"), f"{out}/unknown_artists/v={version}")
    return links


MUSEUM_NORMALIZE_SQL = """
WITH p AS (SELECT _id, ConstituentID, Artist, unnest(range(1, greatest(
             coalesce(len(ConstituentID), 0), coalesce(len(Artist), 0)) + 1)) AS position FROM artworks),
l AS (SELECT _id AS artwork_id, position, ConstituentID[position] AS ConstituentID, Artist[position] AS listed_name FROM p)
SELECT l.*, a.artist_id
FROM l LEFT JOIN (SELECT ConstituentID, max(_id) AS artist_id FROM artists GROUP BY 1) a USING (ConstituentID)
"""


def standardize_artwork_dates(artworks: DataFrame) -> Checked:
    """Read free-text dates as a first and a last year; unreadable ones are set apart with their text.

    Readable are a year, a month and year, two years with a hyphen or en dash (the second may have two
    digits), and a decade like ``(1960s)``, each also after ``c. ``.
    """
    text = F.trim("Date")
    approximate = text.startswith("c. ")
    dated = artworks.withColumns({"_approximate": approximate,
                                  "_text": F.when(approximate, F.substring(text, 4, 2**31 - 1)).otherwise(text)})

    def part(pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract("_text", pattern, group), F.lit("")).cast("long")

    span, short, decade = (r"^([0-9]{4})[-\u2013]([0-9]{4})\z", r"^([0-9]{4})[-\u2013]([0-9]{2})\z", r"^\(([0-9]{3}0)s\)\z")
    one = part(r"^(?:(?:0?[1-9]|1[0-2])/)?([0-9]{4})\z")
    first = F.coalesce(one, part(span), part(short), part(decade))
    last = F.coalesce(one, part(span, 2), part(short) + F.pmod(part(short, 2) - part(short), F.lit(100)), part(decade) + 9)
    dated = dated.withColumns({"_first": first, "_last": last})
    return Checked.of(dated, F.col("_last") >= F.col("_first"),
                      ["_id", F.col("_first").alias("first_year"), F.col("_last").alias("last_year"),
                       F.col("_approximate").alias("approximate")],
                      ["_id", F.col("Date").alias("raw_date"), F.lit("unreadable_date").alias("reason")])


def artwork_dates_standardize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First and last year of every artwork with a readable date; the others are stored apart."""
    out = _out(spark, out_dir, "artwork_dates")
    return standardize_artwork_dates(_artworks(spark, data_dir)).store(f"{out}/artwork_dates").rows


ARTWORK_DATES_STANDARDIZE_SQL = r"""
WITH t AS (SELECT _id, trim(Date, ' ') AS d FROM artworks),
s AS (SELECT _id, starts_with(d, 'c. ') AS approximate, CASE WHEN starts_with(d, 'c. ') THEN d[4:] ELSE d END AS d FROM t),
r AS (
  SELECT _id, approximate, TRY_CAST(right(d, 4) AS BIGINT) AS first_year, TRY_CAST(right(d, 4) AS BIGINT) AS last_year
  FROM s WHERE regexp_full_match(d, '((0?[1-9]|1[0-2])/)?[0-9]{4}')
  UNION ALL SELECT _id, approximate, TRY_CAST(left(d, 4) AS BIGINT), TRY_CAST(right(d, 4) AS BIGINT)
  FROM s WHERE regexp_full_match(d, '[0-9]{4}[-\x{2013}][0-9]{4}')
  UNION ALL SELECT _id, approximate, TRY_CAST(left(d, 4) AS BIGINT),
    TRY_CAST(left(d, 4) AS BIGINT) + (100 + TRY_CAST(right(d, 2) AS BIGINT) - TRY_CAST(left(d, 4) AS BIGINT) % 100) % 100
  FROM s WHERE regexp_full_match(d, '[0-9]{4}[-\x{2013}][0-9]{2}')
  UNION ALL SELECT _id, approximate, TRY_CAST(d[2:5] AS BIGINT), TRY_CAST(d[2:5] AS BIGINT) + 9
  FROM s WHERE regexp_full_match(d, '[(][0-9]{3}0s[)]'))
SELECT _id, first_year, last_year, approximate FROM r WHERE last_year >= first_year
"""


def merge_imports(artists: DataFrame) -> DataFrame:
    """One complete document per artist number, from all documents that bear it.

    Every field comes from the latest document (the greatest ``_id``) that has it. Both years come from the
    latest document whose first year is known. ``documents`` counts what was merged.
    """
    def latest(fields: list[str], cond: Column) -> Column:
        return F.max(F.when(cond, F.struct("_id", *fields)))

    texts = ["DisplayName", "ArtistBio", "Nationality", "Gender", "ULAN", "WikiQID"]
    years = ["BeginDate", "EndDate"]
    merged = artists.groupBy("ConstituentID").agg(
        F.max("_id").alias("_id"), *(latest([c], F.col(c).isNotNull())[c].alias(c) for c in texts),
        F.coalesce(latest(years, F.col("BeginDate") != 0), latest(years, F.lit(True))).alias("years"),
        F.count("*").alias("documents"))
    fields = [f"years.{c}" if c in years else c for c in artists.columns]
    return merged.select(*fields, "documents")


def artist_merge_reimports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge artists imported more than once; stores the collection and which ``_id`` replaces which."""
    out = _out(spark, out_dir, "artist_merge")
    artists = _artists(spark, data_dir)
    merged = write_table(merge_imports(artists), f"{out}/artists")
    kept = merged.where("documents > 1").select("ConstituentID", F.col("_id").alias("replaced_by"))
    write_table(artists.select("_id", "ConstituentID").join(kept, "ConstituentID").where("_id != replaced_by")
                .select("_id", "replaced_by").distinct(), f"{out}/replaced_ids")
    return merged


ARTIST_MERGE_REIMPORTS_SQL = """
SELECT max(_id) AS _id, ConstituentID,
  arg_max(DisplayName, _id) FILTER (DisplayName IS NOT NULL) AS DisplayName,
  arg_max(ArtistBio, _id) FILTER (ArtistBio IS NOT NULL) AS ArtistBio,
  arg_max(Nationality, _id) FILTER (Nationality IS NOT NULL) AS Nationality,
  arg_max(Gender, _id) FILTER (Gender IS NOT NULL) AS Gender,
  CASE WHEN bool_or(BeginDate <> 0) THEN arg_max(BeginDate, _id) FILTER (BeginDate <> 0) ELSE arg_max(BeginDate, _id) END AS BeginDate,
  CASE WHEN bool_or(BeginDate <> 0) THEN arg_max(EndDate, _id) FILTER (BeginDate <> 0) ELSE arg_max(EndDate, _id) END AS EndDate,
  arg_max(ULAN, _id) FILTER (ULAN IS NOT NULL) AS ULAN, arg_max(WikiQID, _id) FILTER (WikiQID IS NOT NULL) AS WikiQID,
  count(*) AS documents
FROM artists GROUP BY ConstituentID
"""
