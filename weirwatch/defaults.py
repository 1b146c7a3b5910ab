"""Default settings shared across jobs."""

# Training: random seed for all splits and fits, and the fraction of records held out for testing.
SEED = 42
TEST_FRACTION = 0.2

# Detection: alarm probability threshold, trigger interval, and maximum micro-batch size.
DECISION_THRESHOLD = 0.5
TRIGGER_SECONDS = 5
MAX_BATCH_MESSAGES = 500_000

# Kafka producer defaults, used unless all three settings are provided.
LINGER_MS = 20
BATCH_KB = 64
ACKS = "1"
