"""Fixed schemas of the source tables and of the typed tables built from them.

Column names follow the delivery files (French) so that files in this layout
load unchanged. Scores and sizes arrive as text and are parsed by
``pollspark.functions.numbers``.
"""

from pyspark.sql import types as T

S, D, DT, L, TS = (T.StringType(), T.DoubleType(), T.DateType(), T.LongType(),
                   T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FIRST_ROUND_RAW = _struct(
    ("scrutin", S), ("publication", DT), ("terrain_start", DT), ("terrain_end", DT),
    ("institut", S), ("commanditaire", S), ("poll_id", S), ("scenario_id", S),
    ("scenario", S), ("candidat", S), ("score", S), ("echantillon_exprimes", S),
    ("couverture", S), ("source_url", S), ("fichier", S), ("ligne", L), ("recu_le", TS))

RUNOFF_RAW = _struct(
    ("scrutin", S), ("publication", DT), ("terrain_start", DT), ("terrain_end", DT),
    ("institut", S), ("commanditaire", S), ("duel_id", S), ("duel", S),
    ("candidat", S), ("score", S), ("echantillon_exprimes", D), ("nsp_pct", D),
    ("source_url", S), ("fichier", S), ("ligne", L), ("recu_le", TS))

POLICY_MEASURES = _struct(
    ("scrutin", S), ("candidat", S), ("parti", S), ("mesure", S), ("categorie", S),
    ("sens_budgetaire", S), ("montant_annonce_mde", D), ("montant_externe_bas_mde", D),
    ("montant_externe_haut_mde", D), ("horizon", S), ("financement_annonce", S),
    ("source_officielle", S), ("date_source", DT), ("statut_2027", S),
    ("precision_chiffrage", S), ("financement_identifie", S), ("vehicule_juridique", S),
    ("contrainte_europeenne", S), ("contrainte_politique", S), ("realite_economique", S),
    ("realite_politique", S), ("niveau_confiance", S), ("fichier", S), ("ligne", L))

MACRO_INDICATORS = _struct(
    ("indicateur", S), ("valeur", D), ("unite", S), ("source", S), ("url", S))

CHANGE_LOG = _struct(("date", DT), ("type", S), ("description", S))

CANDIDATE_ALIASES = _struct(("alias", S), ("candidat_normalise", S))

CONTESTS = _struct(("scrutin", S), ("niveau", S), ("region", S), ("inscrits", L))

SOURCE_SCHEMAS = {
    "first_round_polls": FIRST_ROUND_RAW,
    "runoff_polls": RUNOFF_RAW,
    "policy_measures": POLICY_MEASURES,
    "macro_indicators": MACRO_INDICATORS,
    "change_log": CHANGE_LOG,
    "candidate_aliases": CANDIDATE_ALIASES,
    "contests": CONTESTS,
}

# Typed first-round table: the delivery columns with parsed numbers, the
# sample weight and the canonical candidate name.
FIRST_ROUND_COLUMNS = [f.name for f in FIRST_ROUND_RAW.fields] + ["poids", "candidat_normalise"]
RUNOFF_COLUMNS = [f.name for f in RUNOFF_RAW.fields]
MEASURE_COLUMNS = [f.name for f in POLICY_MEASURES.fields]

# Identity of one delivered line: rows equal on these are copies of each other.
DELIVERY_LINE = ["fichier", "ligne", "recu_le"]
