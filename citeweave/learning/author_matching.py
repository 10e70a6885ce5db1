"""Author disambiguation: match author mentions without an id to known authors.

Each feature is a name variant, either alone or crossed with an organisation, a venue, a co-author,
or an authored or cited paper. Mentions with an id are the training data that maps features to
authors, which avoids pairwise comparison of people who share a common name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, concat, expr, regexp_replace

from citeweave.functions.signatures import might_contain_sql, signature_agg_sql
from citeweave.functions.text import normalize_name, words
from citeweave.learning import features
from citeweave.learning.voting import sum_votes, select_top_label, fit_vote_weights
from citeweave.operators.citations import filter_papers_with_id
from citeweave.operators.joins import skew_join
from citeweave.operators.pairs import assign_blocks, expand_edges_by_members
from citeweave.operators.ranking import number_rows
from citeweave.session import estimate_partitions
from citeweave.storage.scratch import materialize, write_snapshot

# A feature votes only for an author with more than this share of its mentions, and a mention is
# assigned only to an author with more than this share of its votes.
MIN_VOTE_SHARE = 0.5

# For bylines of up to this many authors, co-author features are stored inline on each mention.
MAX_SHORT_BYLINE_AUTHORS = 16

# All features of a name are fitted in one task, unless the name has more mentions than this.
MENTIONS_PER_NAME = 50_000

_CONTEXT_SIGNATURE_WORDS = 32
_BYLINE_HASH_SQL = f"if(size(authors) > {MAX_SHORT_BYLINE_AUTHORS}, xxhash64(authors.id), NULL) AS byline"
_FULL_NAME_HASH_SQL = "xxhash64(full_name)"


def _mentions(papers: DataFrame) -> DataFrame:
    """Extract every author mention with its name variants and context features.

    Returns (subject, label, short_name, full_name, context, byline). `full_name` is null if the
    given name is only an initial. `byline` is the join key for `_build_coauthor_blocks`. It is null
    for short bylines, whose co-authors are already included in `context`.
    """
    paper_features = concat(features.venue_features(), features.citation_features())
    coauthor_ids = expr(
        "if(byline IS NULL, array_remove(ids, coalesce(author.id, '')), NULL)"
    )
    context = concat(
        expr("array(xxhash64('name alone'))"),
        features.hash_features("org", array(normalize_name("author.org"))),
        features.hash_features("author", coauthor_ids),
        "shared",
    )
    given_name_first = regexp_replace("author.name", r"^([^,]*),(.*)$", "$2 $1")
    given_name = "get(parts, 0)"
    family_name = "try_element_at(parts, -1)"
    return (
        filter_papers_with_id(papers)
        .withColumn("shared", paper_features)
        .selectExpr(
            "paper_id", "shared", _BYLINE_HASH_SQL, "authors.id AS ids", "authors"
        )
        .selectExpr("* EXCEPT (authors)", "posexplode(authors) AS (position, author)")
        .filter("author IS NOT NULL")
        .withColumns({"parts": words(given_name_first), "context": context})
        .selectExpr(
            "struct(paper_id, bigint(position) AS position, author.name, author.org) AS subject",
            "nullif(author.id, '') AS label",
            f"concat(left({given_name}, 1), ' ', {family_name}) AS short_name",
            f"if(length({given_name}) > 1, concat({given_name}, ' ', {family_name}), NULL) AS full_name",
            "context",
            "byline",
        )
    )


def _build_coauthor_blocks(papers: DataFrame) -> DataFrame:
    """Materialize the distinct non-empty author ids of each `byline` and assign them to blocks."""
    bylines = filter_papers_with_id(papers).selectExpr(
        _BYLINE_HASH_SQL, "authors.id AS ids"
    )
    members = bylines.filter("byline IS NOT NULL").selectExpr(
        "byline", "explode(ids) AS author_id"
    )
    return assign_blocks(materialize(members.filter("author_id != ''").distinct()))


def _explode_context_features(
    mentions: DataFrame, coauthor_blocks: DataFrame
) -> DataFrame:
    """Explode each mention into one `detail` row per context feature and identified co-author."""
    base_columns = mentions.drop("context", "byline").columns
    coauthor_features = (
        expand_edges_by_members(
            mentions.filter("byline IS NOT NULL").drop("context"),
            coauthor_blocks,
            "byline",
        )
        .filter("byline_author_id IS DISTINCT FROM label")
        .selectExpr(*base_columns, "xxhash64('author', byline_author_id)")
    )
    return mentions.selectExpr(*base_columns, "explode(context) AS detail").union(
        coauthor_features
    )


def _with_name_features(context_features: DataFrame) -> DataFrame:
    """Cross each context feature with every name variant, hashing the pair into `clue`."""
    name_variants = context_features.selectExpr(
        "*", "explode(array(short_name, full_name)) AS form"
    )
    return name_variants.filter("form IS NOT NULL").selectExpr(
        "*", "xxhash64(form, detail) AS clue"
    )


def _select_candidate_features(
    labeled: DataFrame, signatures: DataFrame, coauthor_blocks: DataFrame
) -> DataFrame:
    """Prune labeled mentions to the features an unlabeled mention of the same name may share.

    Returns materialized (paper_id, label, short_name, full_name, details).
    """
    base_columns = ["paper_id", "label", "short_name", "full_name"]
    is_candidate = might_contain_sql(
        "sought_details", "detail", _CONTEXT_SIGNATURE_WORDS
    )
    mentions = skew_join(
        labeled.select("subject.paper_id", "*").drop("subject"),
        signatures,
        "short_name",
    )
    mentions = mentions.withColumn(
        "full_name",
        expr(
            f"if({might_contain_sql('sought_names', _FULL_NAME_HASH_SQL, 1)}, full_name, NULL)"
        ),
    )
    short_bylines = mentions.filter("byline IS NULL").selectExpr(
        *base_columns, f"filter(context, detail -> {is_candidate}) AS details"
    )
    long_bylines = _explode_context_features(
        mentions.filter("byline IS NOT NULL"), coauthor_blocks
    ).filter(is_candidate)
    return materialize(
        short_bylines.union(long_bylines.selectExpr(*base_columns, "array(detail)"))
    )


def _fit_votes_by_name(examples: DataFrame) -> DataFrame:
    """Fit vote weights on the output of `_select_candidate_features`.

    Except for skewed names, rows are partitioned by name before exploding to reduce the shuffle.
    """

    def fit_votes(df: DataFrame) -> DataFrame:
        name_features = _with_name_features(
            df.selectExpr("*", "explode(details) AS detail")
        ).selectExpr(
            "short_name", "paper_id", "clue", "label", f"{MIN_VOTE_SHARE}D AS prior"
        )
        return fit_vote_weights(name_features.distinct(), "short_name")

    counts = write_snapshot(
        examples.groupBy("short_name").count(), total="coalesce(sum(count), 0)"
    )
    skewed_names = broadcast(counts.rows.filter(f"count > {MENTIONS_PER_NAME}"))
    n_partitions = estimate_partitions(
        examples.sparkSession, counts.figures["total"], MENTIONS_PER_NAME
    )
    non_skewed = examples.join(skewed_names, "short_name", "left_anti").repartition(
        n_partitions, "short_name"
    )
    return fit_votes(non_skewed).union(
        fit_votes(examples.join(skewed_names, "short_name", "left_semi"))
    )


def _drop_first_name_mismatches(scores: DataFrame, known_names: DataFrame) -> DataFrame:
    """Drop candidate authors whose known full names all differ from the mention's.

    A candidate is kept if either the author or the mention has no full name.
    """
    full_names = (
        known_names.filter("full_name IS NOT NULL")
        .select("label", "full_name")
        .distinct()
    )
    name_match_flags = full_names.selectExpr("*", "true AS is_same")
    authors_with_full_name = full_names.selectExpr(
        "label", "true AS is_spelled"
    ).distinct()
    joined = skew_join(scores, name_match_flags, full_names.columns, "left")
    joined = skew_join(joined, authors_with_full_name, "label", "left")
    return joined.filter("full_name IS NULL OR is_spelled IS NULL OR is_same")


def match_mentions(papers: DataFrame) -> DataFrame:
    """Match each distinct mention without an id to a known author.

    Returns (paper_id, position, name, org, author_id, confidence). `confidence` rises from 0
    towards 1 with evidence for the author and falls with evidence for other candidates. `author_id`
    and `confidence` are null when there is no clear match.
    """
    mentions = materialize(_mentions(papers))
    coauthor_blocks = _build_coauthor_blocks(papers)
    unlabeled = mentions.filter("label IS NULL").withColumnRenamed("subject", "mention")
    # Each mention has many feature rows, so use a numeric surrogate key, far smaller than its text.
    mention_keys = number_rows(
        unlabeled.select("mention", "full_name").distinct(), [], "subject"
    ).rows
    unlabeled = materialize(
        skew_join(unlabeled, mention_keys.drop("full_name"), "mention").drop("mention")
    )
    context_features = _explode_context_features(unlabeled, coauthor_blocks)
    signatures = materialize(
        context_features.groupBy("short_name").agg(
            expr(
                f"{signature_agg_sql('detail', _CONTEXT_SIGNATURE_WORDS)} AS sought_details"
            ),
            expr(f"{signature_agg_sql(_FULL_NAME_HASH_SQL, 1)} AS sought_names"),
        )
    )

    labeled = mentions.filter("label IS NOT NULL")
    votes = _fit_votes_by_name(
        _select_candidate_features(labeled, signatures, coauthor_blocks)
    )
    scores = sum_votes(
        _with_name_features(context_features).select("subject", "clue").distinct(),
        votes,
    )
    known_names = labeled.select("short_name", "label", "full_name").distinct()
    scores = _drop_first_name_mismatches(
        skew_join(scores, mention_keys.drop("mention"), "subject"),
        materialize(
            skew_join(
                known_names, signatures.select("short_name"), "short_name", "left_semi"
            )
        ),
    )

    matches = select_top_label(scores).filter(f"share > {MIN_VOTE_SHARE}")
    return mention_keys.join(matches, "subject", "left").selectExpr(
        "mention.*",
        "label AS author_id",
        f"share * (1 - exp(-score / {1 - MIN_VOTE_SHARE})) AS confidence",
    )
