"""The export: select prolific users and write one bundle per user.

The plan is built once over all users:

1. profiles of the selected users (one aggregation over pool and challenge
   content, then a join to ``app_user``);
2. their tagged items (joins on the container tables, restricted to the
   selected owners before the large placement and item tables are joined);
3. the links in those items, deduplicated per user and resolved against the
   image store (names only, until the one join that needs the bytes);
4. the bundle entries (items.json, metadata.json, images/...) per user;
5. the sink, which writes each user's folder and zip in the task that holds
   that user's entries.

Users whose names cannot be folder names, whose names collide ignoring case,
whose id is repeated, or whose bundle would not fit in one value are listed
by the preflight and quarantined before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerpack.config import (ASSET_URL_PREFIX, MAX_BUNDLE_BYTES, RECENT_CUTOFF,
                              SELECTION_THRESHOLD, ZIP_LEVEL)
from ownerpack.functions.json import (collect_items_json, item_json, metadata_json,
                                      require_fitting_values)
from ownerpack.functions.links import item_search_text, links_in
from ownerpack.operators import assets as A
from ownerpack.operators.audit import (BAD_NAME, NAME_CLASH, REPEATED_ID, TOO_LARGE,
                                       clash_sizes, is_bad_name)
from ownerpack.operators.assets import links_cte
from ownerpack.operators.counts import SELECTED_USERS_CTE, selected_counts
from ownerpack.operators.items import EXPORT_ITEMS_CTE, user_items
from ownerpack.operators.profiles import profile_record
from ownerpack.plans import sinks
from ownerpack.session import reliable_checkpoint, removes_shuffles, shared_scratch
from ownerpack.sources.assets import named_file_sizes, read_named_files


# Bundles are written in so many steps, each with its share of the users, so that only
# this share of the items is on its way to the writer, and the stored items go as bundles come.
SLICES = 4


def _slice(user_id: str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(SLICES)).cast("int")


def item_facts(items: DataFrame, prefix: str = ASSET_URL_PREFIX) -> DataFrame:
    """What the export needs from each item row, computed in one pass.

    Per exported item: its owner, ordering keys, its JSON text, its text
    size in bytes and the links it holds. The bundle files, the size check
    and the image references are all derived from this one table.
    """
    return items.select(
        "user_id", "source_rank", "context", "item_id",
        item_json().alias("json"),
        _text_bytes().alias("text_bytes"),
        links_in(item_search_text(), prefix).alias("urls"))


@dataclass
class ExportPlan:
    """The lazily built DataFrames of one export over a snapshot ``t``.

    ``assets`` is the image store as ``(file_name, content)``; by default the
    snapshot's ``assets`` table, which is not read when ``image_folder`` is given.
    """

    t: object
    more_than: int = SELECTION_THRESHOLD
    cutoff: object = RECENT_CUTOFF
    prefix: str = ASSET_URL_PREFIX
    assets: DataFrame | None = None
    counts: DataFrame = field(init=False)
    asset_sizes: DataFrame | None = None
    image_folder: str | None = None
    _facts: DataFrame | None = field(init=False, default=None)
    _facts_path: str | None = field(init=False, default=None)
    _selection_stored: bool = field(init=False, default=False)

    def __post_init__(self):
        self.counts = selected_counts(self.t, self.more_than, self.cutoff)
        if self.image_folder is not None:
            self.with_image_folder(self.image_folder)
        elif self.assets is None:
            self.assets = self.t["assets"]
        if self.asset_sizes is None:
            self.asset_sizes = self.assets.select(
                "file_name", F.length("content").cast("long").alias("size"))

    def with_image_folder(self, folder: str) -> "ExportPlan":
        """Take image bytes from a flat folder instead of the ``assets`` table.

        Only the distinct linked names are opened, each once, inside tasks;
        the folder is never listed. A name that cannot be read is missing.
        """
        names = self.distinct_assets.select("file_name")
        self.assets = read_named_files(names, folder)
        self.asset_sizes = named_file_sizes(names, folder)
        return self

    def restrict(self, user_ids: DataFrame) -> "ExportPlan":
        """The same plan over a subset of the selected users (``user_ids.id``)."""
        plan = ExportPlan(self.t, self.more_than, self.cutoff, self.prefix, self.assets,
                          self.asset_sizes)
        plan.image_folder = self.image_folder
        ids = user_ids.select("id")
        plan.counts = self.counts.join(ids, "id", "left_semi")
        if self._facts is not None:
            plan._facts = self._facts.join(ids.withColumnRenamed("id", "user_id"),
                                           "user_id", "left_semi")
        return plan

    def materialise_selection(self) -> "ExportPlan":
        """Compute the selected users once; every later join reads the result.

        Without this, each path that restricts to the selected users would
        aggregate the item and placement tables again.
        """
        if not self._selection_stored:
            self.counts = reliable_checkpoint(self.counts)
            self._selection_stored = True
        return self

    def materialise(self) -> "ExportPlan":
        """Cut lineage after the selection and after the item joins.

        Every later step reads the two stored results instead of joining the
        item and placement tables again. The per-item table is Parquet, so
        steps that need only sizes or links do not read the items' JSON.
        """
        self.materialise_selection()
        facts = item_facts(self.items, self.prefix)
        path = shared_scratch(facts.sparkSession, "item-facts")
        facts = facts.withColumn("slice", _slice("user_id"))
        facts.write.partitionBy("slice").option("compression", "zstd").parquet(path)
        self._facts, self._facts_path = facts.sparkSession.read.schema(facts.schema).parquet(path), path
        if self.image_folder is not None:
            self.with_image_folder(self.image_folder)  # from now on, names come from the stored table
        return self

    def slices(self) -> list["ExportPlan"]:
        """This plan, once materialised, as several plans with a share of the users and of the stored items each."""
        plans = []
        for k in range(SLICES):
            plan = ExportPlan(self.t, self.more_than, self.cutoff, self.prefix, self.assets, self.asset_sizes)
            plan.counts = self.counts.where(_slice("id") == k)
            plan._facts = self._facts.where(F.col("slice") == k)
            plans.append(plan)
        return plans

    def _remove_stored(self, folder: str = "") -> None:
        spark = self._facts.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._facts_path + folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def release_slice(self, k: int) -> None:
        """Remove what :meth:`materialise` stored for the ``k``-th of :meth:`slices`; nothing may read it from now on."""
        self._remove_stored(f"/slice={k}")

    def release(self) -> None:
        """Remove the per-item table that :meth:`materialise` wrote; later steps join the items again."""
        if self._facts_path is not None:
            self._remove_stored()
            self._facts = self._facts_path = None
            if self.image_folder is not None:
                self.with_image_folder(self.image_folder)

    @property
    def profiles(self) -> DataFrame:
        return profile_record(self.counts)

    @property
    def users(self) -> DataFrame:
        return self.counts.select(F.col("id").alias("user_id"), "username")

    @property
    def items(self) -> DataFrame:
        return user_items(self.t, self.counts.select("id"))

    @property
    def facts(self) -> DataFrame:
        if self._facts is None:
            return item_facts(self.items, self.prefix)
        return self._facts.drop("slice")

    @property
    def references(self) -> DataFrame:
        return A.references_from_links(self.facts, self.prefix)

    @property
    def distinct_assets(self) -> DataFrame:
        return A.distinct_assets(self.references)

    @property
    def resolved_assets(self) -> DataFrame:
        return A.resolved_assets(self.distinct_assets, self.assets, self.asset_sizes)

    @property
    def missing_assets(self) -> DataFrame:
        return A.missing_assets(self.distinct_assets, self.assets, self.counts)

    @property
    def items_json(self) -> DataFrame:
        """Each user's items as one value. Once the items are stored, their sizes are checked first."""
        return self.named_items_json.select("user_id", "json")

    @property
    def named_items_json(self) -> DataFrame:
        """:attr:`items_json` with each user's ``username``."""
        if self._facts is not None:
            require_fitting_values(self._facts, MAX_BUNDLE_BYTES)
        return collect_items_json(self.counts, self.facts, keep=("username",))

    @property
    def metadata_json(self) -> DataFrame:
        return metadata_json(self.profiles)


def bundle_entries(plan: ExportPlan) -> DataFrame:
    """Every file of every bundle: ``(user_id, username, path, content)``.

    items.json and metadata.json for each user, and ``images/<name>`` once
    per distinct linked name found in the store. Usernames are attached to
    narrow rows, before an items.json is put together and before image bytes
    are fetched, so neither is moved again.
    """
    metadata = plan.metadata_json.join(plan.users, "user_id")
    json_files = (plan.named_items_json.withColumn("path", F.lit("items.json"))
                  .unionByName(metadata.withColumn("path", F.lit("metadata.json")))
                  .select("user_id", "username", "path", F.col("json").cast("binary").alias("content")))
    return json_files.unionByName(plan_images(plan, F.col("content")))


def plan_images(plan: ExportPlan, *columns: Column) -> DataFrame:
    """Every linked image that is stored: user_id, username, path and ``columns`` made from its ``content``."""
    pairs = plan.distinct_assets.select("user_id", "file_name").join(plan.users, "user_id")
    return A.with_contents(pairs, plan.assets, plan.asset_sizes).select(
        "user_id", "username", F.concat(F.lit("images/"), F.col("file_name")).alias("path"), *columns)


def store_linked_images(plan: ExportPlan, layout: sinks.Layout, level: int = ZIP_LEVEL,
                        write_tree: bool = True, write_zip: bool = True) -> DataFrame:
    """Store every image that the bundles link, once for the run ``layout``: column ``file_name``."""
    linked = plan.distinct_assets.select("file_name").distinct()
    return sinks.store_images(plan.assets.join(linked, "file_name", "left_semi"), layout, level, write_tree, write_zip)


def bundle_parts(plan: ExportPlan, stored: DataFrame) -> DataFrame:
    """The bundle files in the form that the writer streams.

    Same files as :func:`bundle_entries`, but items.json arrives as an
    opening bracket, one row per serialised item in export order, and a
    closing bracket, so no user's item list is ever one value. Item rows
    carry no username; the writer takes it from the user's other rows. Rows of
    images carry only names, of those that :func:`store_linked_images` has ``stored``.
    """
    users = plan.users
    linked = plan.distinct_assets.select("user_id", "file_name")
    images = (linked.join(users, "user_id").join(stored, "file_name")
              .select("user_id", "username", F.concat(F.lit(sinks.IMAGES), "file_name").alias("path"), F.lit(sinks.STORED).alias("part"),
                      F.lit(None).cast("binary").alias("content")))

    brackets = (users.select("user_id", "username", F.lit("items.json").alias("path"),
                             F.lit(sinks.OPEN).alias("part"),
                             F.encode(F.lit("["), "UTF-8").alias("content"))
                .unionByName(users.select(
                    "user_id", "username", F.lit("items.json").alias("path"),
                    F.lit(sinks.CLOSE).alias("part"),
                    F.encode(F.lit("]"), "UTF-8").alias("content"))))
    item_rows = plan.facts.select(
        "user_id", F.lit(None).cast("string").alias("username"),
        F.lit("items.json").alias("path"), F.lit(sinks.ITEM).alias("part"),
        F.col("source_rank").cast("string").alias("order_rank"),
        F.col("context").alias("order_context"), F.col("item_id").alias("order_item"),
        F.encode("json", "UTF-8").alias("content"))
    metadata = (plan.metadata_json.join(users, "user_id")
                .select("user_id", "username", F.lit("metadata.json").alias("path"),
                        F.encode("json", "UTF-8").alias("content")))
    return (metadata.withColumn("part", F.lit(sinks.WHOLE)).unionByName(images).unionByName(brackets)
            .unionByName(item_rows, allowMissingColumns=True))


def _text_bytes():
    def n(c):
        return F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("long")
    tags = F.aggregate(F.coalesce(F.col("tags"), F.array().cast("array<string>")),
                       F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)).cast("long"))
    return n("context") + n("item_id") + n("item_title") + n("item_doc") \
        + n("explanation_doc") + tags


def bundle_size_check(plan: ExportPlan, limit: int = MAX_BUNDLE_BYTES) -> DataFrame:
    """Per selected user: item count, text bytes, image count and bytes, and
    whether the bundle exceeds ``limit``.

    Sizes are sums computed map-side; no item text or image is grouped.
    """
    text = (plan.facts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("text_bytes").alias("text_bytes")))
    sizes = plan.asset_sizes
    images = (plan.distinct_assets.select("user_id", "file_name").join(sizes, "file_name")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_images"),
                                      F.sum("size").alias("image_bytes")))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return (plan.counts.select(F.col("id").alias("user_id"))
            .join(text, "user_id", "left").join(images, "user_id", "left")
            .select("user_id", z("n_items"), z("text_bytes"), z("n_images"),
                    z("image_bytes"))
            .withColumn("too_large",
                        (F.col("text_bytes") + F.col("image_bytes")) > F.lit(limit)))


def export_preflight(plan: ExportPlan, sizes: DataFrame | None = None) -> DataFrame:
    """Selected users the export must skip, one row per user and reason.

    Reasons: ``bad_name`` (NULL, empty, ``.``, ``..`` or a path separator),
    ``name_clash`` (another selected user has the same name ignoring case),
    ``repeated_id`` (the id occurs more than once in ``app_user``) and
    ``too_large`` (see :func:`bundle_size_check`).
    """
    users = plan.users
    bad = users.where(is_bad_name(F.col("username"))).withColumn("reason", F.lit(BAD_NAME))
    clashes = clash_sizes(users).where(F.col("n_same") > 1).select("_lname")
    clash = (users.withColumn("_lname", F.lower("username"))
             .join(clashes, "_lname", "left_semi").drop("_lname")
             .withColumn("reason", F.lit(NAME_CLASH)))
    repeated_ids = (plan.t["app_user"].groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1).select(F.col("id").alias("user_id")))
    repeated = (users.join(repeated_ids, "user_id", "left_semi")
                .withColumn("reason", F.lit(REPEATED_ID)))
    if sizes is None:
        sizes = bundle_size_check(plan)
    large = (users.join(sizes.where("too_large").select("user_id"), "user_id", "left_semi")
             .withColumn("reason", F.lit(TOO_LARGE)))
    return (bad.unionByName(clash).unionByName(repeated).unionByName(large)
            .dropDuplicates(["user_id", "reason"])
            .select("user_id", "username", "reason"))


@dataclass
class ExportResult:
    """Where one export run wrote, and its tables (read back from storage)."""

    layout: sinks.Layout
    summary: DataFrame
    receipts: DataFrame
    quarantine: DataFrame
    missing: DataFrame
    written: DataFrame


@removes_shuffles
def export_bundles(spark: SparkSession, plan: ExportPlan, out: str,
                   write_tree: bool = True, write_zip: bool = True,
                   level: int = ZIP_LEVEL, run_id: str | None = None,
                   max_bundle_bytes: int = MAX_BUNDLE_BYTES,
                   only: DataFrame | None = None) -> ExportResult:
    """Run the whole export into ``out``.

    Users whose bundle exceeds ``max_bundle_bytes`` are quarantined. The writer
    streams each bundle, so the limit can be raised for larger ones. With
    ``only`` (user ids, column ``id``), just these of the selected users are
    exported, and the output of all others is left as it is.

    Order of writes: the quarantine table and the missing-image report (before
    any bundle), the bundles (folders and zips), then the receipts. The stored
    items of each share of the users are removed once its bundles are written.
    Every table goes to the run's folder of records, beside ``out``; each is
    read back from storage, so later steps do not recompute the plan.
    """
    layout = sinks.Layout(out.rstrip("/"), run_id or sinks.new_run_id())
    everyone = plan.materialise_selection()
    if only is not None:
        plan = plan.restrict(only)
    plan.materialise()
    sizes = reliable_checkpoint(bundle_size_check(plan, max_bundle_bytes))
    problems = export_preflight(everyone, sizes)  # a name can clash with that of any selected user
    if only is not None:
        problems = problems.join(only.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    problems.write.parquet(layout.table("quarantine"))
    quarantine = spark.read.parquet(layout.table("quarantine"))

    exported = plan.restrict(
        plan.counts.select("id").join(
            quarantine.select(F.col("user_id").alias("id")), "id", "left_anti"))
    stored = reliable_checkpoint(store_linked_images(exported, layout, level, write_tree, write_zip))
    exported.missing_assets.write.parquet(layout.table("missing_images"))
    for k, part in enumerate(exported.slices()):
        (sinks.write_bundles(bundle_parts(part, stored), layout, write_tree, write_zip, level=level)
         .drop("archive").write.mode("append").parquet(layout.table("written")))
        plan.release_slice(k)
    written = spark.read.parquet(layout.table("written"))

    receipts_path = layout.table("receipts")
    (written.where(F.col("kind") == sinks.ARCHIVE)
     .select("username", F.lit("SUCCESS").alias("status"),
             F.col("n_bytes").alias("archive_bytes"))
     .write.parquet(receipts_path))
    (written.where(F.col("kind") == sinks.REPLACED)
     .select("user_id", "path", F.concat(F.lit(f"{layout.replaced}/"), "path").alias("kept_as"))
     .write.parquet(layout.table("replaced")))
    sinks.remove_staging(layout)

    receipts = spark.read.parquet(receipts_path)
    missing = spark.read.parquet(layout.table("missing_images"))
    images = (written.where((F.col("kind") == sinks.TREE) & F.col("path").startswith("images/"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_images")))
    if not write_tree:
        images = sizes.select("user_id", "n_images")
    archives = (written.where(F.col("kind") == sinks.ARCHIVE)
                .select("user_id", F.col("n_bytes").alias("archive_bytes")))
    n_missing = missing.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_missing"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    summary = (sizes.join(quarantine.select("user_id"), "user_id", "left_anti")
               .select("user_id", "n_items")
               .join(exported.users, "user_id")
               .join(images, "user_id", "left")
               .join(n_missing, "user_id", "left")
               .join(archives, "user_id", "left")
               .select("user_id", "username", "n_items", z("n_images"), z("n_missing"),
                       F.col("archive_bytes").cast("long").alias("archive_bytes")))
    summary.write.parquet(layout.table("summary"))
    plan.release()
    spark.range(1).select(F.lit(layout.run_id).alias("run_id")).write.parquet(layout.table("finished"))
    return ExportResult(layout, spark.read.parquet(layout.table("summary")), receipts, quarantine, missing, written)


def export_runs(spark: SparkSession, out: str) -> DataFrame:
    """Every finished run into an output root, oldest first.

    run_no, run_id, users_exported, users_quarantined, images_missing and
    files_replaced. The records of a run are never written again; which files it
    replaced, and where their earlier versions are kept, is in its ``replaced`` table.
    """
    records = sinks.Layout(out.rstrip("/"), "*")
    run = F.regexp_extract(F.col("_metadata.file_path"), "/runs/([^/]+)/", 1).alias("run_id")

    def count(table: str, schema: str, what: Column, name: str) -> DataFrame:
        return (spark.read.schema(schema).parquet(records.table(table)).select("*", run)
                .groupBy("run_id").agg(what.cast("long").alias(name)))

    runs = (spark.read.schema("run_id string").parquet(records.table("finished"))
            .join(count("summary", "user_id string", F.count("user_id"), "users_exported"), "run_id", "left")
            .join(count("quarantine", "user_id string", F.countDistinct("user_id"), "users_quarantined"), "run_id", "left")
            .join(count("missing_images", "user_id string, file_name string", F.countDistinct("user_id", "file_name"), "images_missing"), "run_id", "left")
            .join(count("replaced", "path string", F.count("path"), "files_replaced"), "run_id", "left"))
    return runs.select(F.row_number().over(Window.orderBy("run_id")).cast("long").alias("run_no"), "run_id",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("users_exported", "users_quarantined", "images_missing", "files_replaced")])


def mailing_list(result: ExportResult, plan: ExportPlan) -> DataFrame:
    """Where to send each archive of a finished run; also written to the run's ``mailing`` table.

    user_id, username, address, source, n_same and archive_bytes. The address is
    the user's ``email`` or else ``googleEmail``, without outer white space, if
    it has one @ with something on both sides and no white space inside.
    ``n_same`` counts the archives that go to the same address, whatever its case.
    """
    def usable(column: str) -> Column:
        address = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
        return F.when(address.rlike(r"(?U)\A[^@\s]+@[^@\s]+\z"), address)

    addresses = plan.counts.select(F.col("id").alias("user_id"), usable("email").alias("first"), usable("googleEmail").alias("second"))
    rows = (result.summary.select("user_id", "username", "archive_bytes").join(addresses, "user_id", "left")
            .withColumn("address", F.coalesce("first", "second"))
            .withColumn("source", F.when(F.col("first").isNotNull(), "email").when(F.col("second").isNotNull(), "googleEmail"))
            .withColumn("mailbox", F.lower("address")))
    same = rows.filter("mailbox is not null").groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_same"))
    path = result.layout.table("mailing")
    (rows.join(same, "mailbox", "left").select("user_id", "username", "address", "source", F.coalesce("n_same", F.lit(0)).alias("n_same"), "archive_bytes")
     .write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def export_rerun(spark: SparkSession, plan: ExportPlan, out: str) -> DataFrame:
    """Run the export over an existing output root and list the bundle files after it.

    Each selected user's folder and zip are replaced as a unit; folders and
    zips of other usernames are left as they were.
    """
    export_bundles(spark, plan, out)
    return sinks.list_bundle_files(spark, out)



# Checking SQL (DuckDB).

EXPORT_COUNT_GAP_SQL = "WITH " + SELECTED_USERS_CTE + ", " + EXPORT_ITEMS_CTE + """
SELECT s.id AS user_id, s.num_items AS counted,
       COUNT(i.user_id)::BIGINT AS exported,
       (s.num_items - COUNT(i.user_id))::BIGINT AS gap
FROM selected s LEFT JOIN items i ON i.user_id = s.id
GROUP BY s.id, s.num_items
"""

EMPTY_BUNDLES_SQL = "WITH " + SELECTED_USERS_CTE + ", " + EXPORT_ITEMS_CTE + """
SELECT s.id AS user_id, s.username
FROM selected s WHERE s.id NOT IN (SELECT user_id FROM items)
"""

# Per selected user: item text bytes and resolved image bytes.
BUNDLE_SIZES_CTE = links_cte() + """,
text AS (
    SELECT user_id, COUNT(*)::BIGINT AS n_items,
           SUM(COALESCE(strlen(context), 0) + COALESCE(strlen(item_id), 0)
               + COALESCE(strlen(item_title), 0)
               + COALESCE(strlen(item_doc), 0)
               + COALESCE(strlen(explanation_doc), 0)
               + COALESCE(list_sum(list_transform(tags,
                     lambda x: COALESCE(strlen(x), 0))), 0))::BIGINT AS text_bytes
    FROM items GROUP BY user_id
),
images AS (
    SELECT p.user_id, COUNT(*)::BIGINT AS n_images,
           SUM(octet_length(a.content))::BIGINT AS image_bytes
    FROM pairs p JOIN assets a ON a.file_name = p.file_name GROUP BY p.user_id
),
sizes AS (
    SELECT s.id AS user_id, COALESCE(t.n_items, 0)::BIGINT AS n_items,
           COALESCE(t.text_bytes, 0)::BIGINT AS text_bytes,
           COALESCE(i.n_images, 0)::BIGINT AS n_images,
           COALESCE(i.image_bytes, 0)::BIGINT AS image_bytes,
           COALESCE(t.text_bytes, 0) + COALESCE(i.image_bytes, 0) > 2000000000 AS too_large
    FROM selected s LEFT JOIN text t ON t.user_id = s.id LEFT JOIN images i ON i.user_id = s.id
)"""

BUNDLE_SIZE_CHECK_SQL = BUNDLE_SIZES_CTE + """
SELECT user_id, n_items, text_bytes, n_images, image_bytes, too_large FROM sizes
"""

EXPORT_PREFLIGHT_SQL = BUNDLE_SIZES_CTE + """,
clash AS (
    SELECT lower(username) AS l FROM selected WHERE username IS NOT NULL
    GROUP BY 1 HAVING COUNT(*) > 1
),
problems AS (
    SELECT id AS user_id, username, 'bad_name' AS reason FROM selected
    WHERE username IS NULL OR username IN ('', '.', '..')
       OR contains(username, '/') OR contains(username, '\\')
    UNION ALL
    SELECT id, username, 'name_clash' FROM selected WHERE lower(username) IN (SELECT l FROM clash)
    UNION ALL
    SELECT id, username, 'repeated_id' FROM selected
    WHERE id IN (SELECT id FROM app_user GROUP BY id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT s.id, s.username, 'too_large' FROM selected s JOIN sizes z ON z.user_id = s.id
    WHERE z.too_large
)
SELECT DISTINCT user_id, username, reason FROM problems
"""
