from cartlake.cli import main

main()
