"""Extract recurring themes from restricted feedback comments. Only keywords used by several workspaces are output."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import REASON_TAGS
from answergauge.functions.text import sql_list
from answergauge.learning.comments import WORD_PATTERN
from answergauge.operators.dedup import keep_first
from answergauge.operators.skew import MAX_HOT_KEYS, HotKeys, salted_lookup
from answergauge.plans.periods import ReportingWindow
from answergauge.scratch import materialize

LANGUAGES = ("italian", "german", "spanish", "english")
# Negation words in the supported languages.
NEGATIONS = (
    *("non", "mai", "né", "nessun", "nessuna", "nessuno", "niente", "senza"),
    *("nicht", "nichts", "nie", "kein", "keine", "keinen", "keiner", "ohne"),
    *("no", "nada", "ni", "ningún", "ninguna", "nunca", "sin"),
    *("not", "cannot", "never", "nothing", "without"),
)
# Email addresses, paths, URLs and tokens containing a digit may be PII.
IDENTIFIER_PATTERN = r"(?<!\S)[^\s@/\\0-9]*+[@/\\0-9]\S*+"
CLAUSE_DELIMITER_PATTERN = r'[.,;:!?¡¿()"\n]+| - '

# A theme is reported only if at least this many workspaces use it, so it cannot identify any one of them.
MIN_THEME_WORKSPACES = 3
# A theme without sentiment is classified as a legal subject if one module has at least this share of its mentions.
SUBJECT_SHARE = 0.8
# Fallback labels for comments with no reportable theme.
RARE_THEME = "(rare wording)"
WORDLESS_THEME = "(no words)"

_COMMENT_COLUMNS = (
    "feedback_id",
    "workspace_id",
    "module_tag",
    "period",
    "is_negative",
    "has_reason",
)


def extract_comment_themes(
    feedback: DataFrame,
    events: DataFrame,
    window: ReportingWindow,
    hot_event_keys: HotKeys = (),
    min_workspaces: int = MIN_THEME_WORKSPACES,
) -> DataFrame:
    """Count the themes of all comments on the given events, per period and module.

    Each clause is assigned its keyword bigram used by the most workspaces, falling back to a unigram,
    prefixed with ``not`` if the clause is negated. Every non-blank comment is counted at least once.

    ``tone`` separates ``complaint`` and ``praise``, which correlate with the rating, from ``neutral`` themes. A
    ``subject`` only describes the question's topic, so it is counted only for comments with no other kind of theme.
    ``unexplained_count`` is the number of negative comments without a specific reason tag: a complaint
    with a high count is a candidate for a new tag. Themes are not merged across languages.
    """
    answers = materialize(
        events.select("event_id", "workspace_id", "module_tag", window.period())
    )
    text_feedback = feedback.where("trim(free_text) <> ''")
    # Mentions are computed twice rather than materialised because they contain every word of the comments.
    mentions = _extract_candidate_themes(
        salted_lookup(
            text_feedback, answers, "event_id", "feedback_id", hot_event_keys, "inner"
        )
    )
    themes = _select_frequent_themes(mentions, min_workspaces)
    hot_theme_rows = (
        themes.orderBy(F.desc("uses"))
        .limit(MAX_HOT_KEYS)
        .select(F.hash("theme"))
        .collect()
    )
    clauses = keep_first(
        salted_lookup(
            mentions, themes, "theme", "feedback_id", [row[0] for row in hot_theme_rows]
        ),
        ["feedback_id", "clause_no"],
        [
            F.isnull("spread"),
            F.col("theme").contains(" + ").desc(),
            F.desc("spread"),
            F.asc("theme"),
        ],
    )
    comments = clauses.groupBy(*_COMMENT_COLUMNS).agg(
        F.expr(
            "collect_set(struct(theme, tone)) filter (where tone <> 'subject') as remarks"
        ),
        F.expr(
            "collect_set(struct(theme, tone)) filter (where tone = 'subject') as subjects"
        ),
        F.expr(
            f"if(count(theme) > 0, '{RARE_THEME}', '{WORDLESS_THEME}') as otherwise"
        ),
    )
    return (
        comments.selectExpr(
            "*", "inline_outer(if(size(remarks) > 0, remarks, subjects))"
        )
        .withColumns(
            {
                "theme": F.coalesce("theme", "otherwise"),
                "tone": F.coalesce("tone", F.lit("neutral")),
            }
        )
        .groupBy("period", "module_tag", "theme", "tone")
        .agg(
            F.expr("count(*) as comment_count"),
            F.expr("count_if(is_negative) as negative_count"),
            F.expr("count_if(is_negative and not has_reason) as unexplained_count"),
            F.expr("count(distinct workspace_id) as workspace_count"),
        )
    )


def _select_frequent_themes(mentions: DataFrame, min_workspaces: int) -> DataFrame:
    """Return the themes used by at least ``min_workspaces`` workspaces, labelled with a ``tone``.

    A complaint's negative rate is at least halfway from the baseline to 1; for praise, at least halfway to 0.
    """
    agg_exprs = (
        "count(distinct workspace_id) as spread",
        "count(*) as uses",
        "count_if(is_negative) as negative_uses",
    )
    grouped = mentions.where("theme is not null").groupingSets(
        [["theme"], ["theme", "module_tag"]], "theme", "module_tag"
    )
    counts = grouped.agg(
        *map(F.expr, agg_exprs),
        F.expr("if(grouping_id() = 0, count(*), 0) as uses_in_one_module"),
    )
    theme_stats = counts.groupBy("theme").agg(
        *[F.max(name).alias(name) for name in counts.columns[2:]]
    )
    themes = materialize(theme_stats.where(f"spread >= {min_workspaces}"))
    baseline_rate = themes.selectExpr(
        "coalesce(sum(negative_uses) / sum(uses), 0)"
    ).first()[0]
    negative_rate = F.col("negative_uses") / F.col("uses")
    tone = (
        F.when(negative_rate >= (1 + baseline_rate) / 2, "complaint")
        .when(negative_rate <= baseline_rate / 2, "praise")
        .when(F.col("uses_in_one_module") >= SUBJECT_SHARE * F.col("uses"), "subject")
    )
    return themes.withColumn("tone", tone.otherwise("neutral"))


def _extract_candidate_themes(comments: DataFrame) -> DataFrame:
    """Return one row per comment clause and candidate ``theme``. The theme is null for a clause with no words."""
    specific_tags = [tag for tag in REASON_TAGS if tag != "other"]
    scrubbed = F.regexp_replace(
        F.regexp_replace(F.lower("free_text"), IDENTIFIER_PATTERN, "."),
        r"n['’]t\b",
        " not",
    )
    clauses = comments.select(
        "*",
        F.expr("thumbs <=> -1 as is_negative"),
        F.expr(f"(reason_tag in {sql_list(specific_tags)}) is true as has_reason"),
        F.posexplode(F.split(scrubbed, CLAUSE_DELIMITER_PATTERN)).alias(
            "clause_no", "clause"
        ),
    ).select(
        *_COMMENT_COLUMNS,
        "clause_no",
        F.regexp_extract_all("clause", F.lit(WORD_PATTERN), 0).alias("words"),
    )

    stop_words = [
        word
        for language in LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", stopWords=[*stop_words, *NEGATIONS]
    )
    keywords_df = (
        remover.setCaseSensitive(True)
        .transform(clauses)
        .selectExpr(
            "*",
            # If a clause contains only stop words, such as "not so", use them as its keywords.
            "if(size(content) > 0, content, words) as keywords",
            f"if(size(content) > 0 and arrays_overlap(words, array{sql_list(NEGATIONS)}), 'not ', '') as sign",
        )
    )
    # Sort each bigram alphabetically so that a theme is a keyword pair rather than a verbatim quote.
    bigrams_sql = """transform(
        slice(keywords, 2, size(keywords)),
        (word, i) -> least(word, keywords[i]) || ' + ' || greatest(word, keywords[i])
    )"""
    terms = keywords_df.selectExpr(
        *_COMMENT_COLUMNS,
        "clause_no",
        "sign",
        f"explode_outer(array_union({bigrams_sql}, keywords)) as term",
    )
    return terms.selectExpr(*_COMMENT_COLUMNS, "clause_no", "sign || term as theme")
