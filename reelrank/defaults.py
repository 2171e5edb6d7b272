"""Default recommender settings. Each can be overridden where it is used."""

# Hold-out split and cross-validation.
SEED = 9119
TRAIN_PERCENT = 70
N_FOLDS = 10

# Hyperparameter search grid.
RANKS = (10, 50, 100, 150, 200)
REG_PARAMS = (0.001, 0.01, 0.1)

# Hyperparameters used when a model is fitted without tuning.
RANK = 10
REG_PARAM = 0.1
ITERATIONS = 10
# Iterations for online retraining, which warm-starts from the model being served.
WARM_ITERATIONS = 5

# Serving: candidates scored per user, recommendations per list and rows per preview.
CANDIDATE_POOL_SIZE = 1000
N_RECOMMENDATIONS = 30
PREVIEW_ROWS = 20

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0
