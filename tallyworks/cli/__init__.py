"""Command-line interface: ``parser`` defines the arguments and ``commands`` runs the jobs."""
