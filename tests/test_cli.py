from workforce.__main__ import main


def test_generate_then_report(spark, scratch, capsys):
    assert main(["generate", "300", f"{scratch}/employees"]) == 0
    assert capsys.readouterr().out.strip().endswith("300")
    assert main(["report", f"{scratch}/employees", f"{scratch}/out", "--rankings"]) == 0
    written = [line.split("\t")[0] for line in capsys.readouterr().out.strip().splitlines()]
    assert len(written) == 9 and "salary_rankings" in written
    assert spark.read.parquet(f"{scratch}/out/flattened_employee_data.parquet").count() == 300
