"""Neural sentiment classifiers (LSTM, CNN, LSTM+CNN) trained and scored on executors.

The kernels are plain NumPy and run inside Arrow batch functions, so the
corpus never leaves the executors; only model parameters pass through the
Spark driver between training rounds.
"""
