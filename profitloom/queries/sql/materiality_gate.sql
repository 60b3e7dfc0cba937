SELECT * REPLACE (period_profit::DOUBLE AS period_profit, gate::DOUBLE AS gate) FROM gates
