"""DataFrame -> DataFrame building blocks of the click-prediction jobs."""
