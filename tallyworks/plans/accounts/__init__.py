"""Bank accounts: monthly statements, balance transitions, activity and storage node allocation."""
