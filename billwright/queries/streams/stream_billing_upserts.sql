SELECT * FROM ${winning_updates}
