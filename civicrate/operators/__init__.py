"""DataFrame-to-DataFrame operators of the study, composable with ``df.transform``."""
