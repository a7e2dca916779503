"""Statistical models fitted to historical observations for forecasting and scoring."""
