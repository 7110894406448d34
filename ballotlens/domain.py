"""Column names and defaults shared by every job."""

KEY = "candidate_id"
LABEL = "eleito"
PERIOD = "election_year"

EARLIER_ELECTION = 2020
LATER_ELECTION = 2024
SEED = 42

# Spark supports a maximum tree depth of 30.
FOREST_DEPTH = 30
FOREST_BINS = 128

# Accuracy, F1 and ROC-AUC of the individual models in the previous study.
RECORDED_BASELINES = (
    ("SVM", 0.5240, 0.2190, 0.4744),
    ("GradientBoosting", 0.5214, 0.2828, 0.5011),
)

# The ten spend categories. The last is also the catch-all for unmatched expenses.
SPEND_FEATURES = (
    "midia_propaganda",
    "materiais_graficos_sonoros",
    "mobilizacao_humana",
    "gestao_administrativa",
    "infraestrutura_basica",
    "apoio_politico",
    "pesquisa_eleitoral",
    "aquisicoes_bens",
    "comunicacao_correspondencia",
    "diversos",
)

# Municipality and campaign attributes.
CONTEXT_FEATURES = (
    "idhm",
    "pib_per_capita",
    "habitantes",
    "total_receitas_brutas_ibge",
    "nr_partido",
    "eleitores",
    "vagas",
    "total_receita",
)

# A feature's position in this tuple is its ``feature_idx``, which also breaks ties in rankings.
FEATURES = SPEND_FEATURES + CONTEXT_FEATURES

CATCH_ALL_CATEGORY = "diversos"

INDIVIDUAL = "Individual"
ENSEMBLE = "Ensemble"
