"""Training-data operators: language, quality and toxicity scores, secret and
license scans, duplicate removal, benchmark decontamination, nearest
neighbours and source mixing over document tables."""
