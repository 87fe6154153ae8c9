"""DataFrame -> DataFrame building blocks of every warehouse layer and report."""
