"""Train, tune, save and apply forecast models. Training data stays on the executors."""
