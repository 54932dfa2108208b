"""Jobs composed from the operators, one per report or pipeline, each taking a tables folder."""
